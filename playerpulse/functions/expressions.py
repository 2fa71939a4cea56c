"""Column expressions: ages, hit rates, classes, click totals, chat id parsing, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hit rate above which a player is in ranking class 1. The study describes it as the
# average hit rate but uses this fixed literal.
HIT_RATE_THRESHOLD = 0.110162

# Year ages are measured in. The telemetry covers 2025, so ages are as of that year rather
# than of the clock, which keeps reruns reproducible.
AS_OF_YEAR = 2025

# Text of a valid chat id after trimming white space: optional sign, digits, optional fraction.
ID_TEXT_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_in_years(dob: str | Column, as_of_year: int = AS_OF_YEAR) -> Column:
    """Calendar age: the year minus the birth year, ignoring the birthday; null without a date."""
    return (F.lit(as_of_year) - F.year(_col(dob))).cast("int")


def hit_rate(hits: str | Column, clicks: str | Column) -> Column:
    """Hits per game click; null when either is missing or there are no clicks."""
    return F.try_divide(_col(hits).cast("double"), _col(clicks).cast("double"))


def ranking_class(rate: str | Column, threshold: float = HIT_RATE_THRESHOLD) -> Column:
    """1 when the hit rate is strictly above the threshold, else 0 (a missing rate gives 0)."""
    return F.when(_col(rate) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def total_clicks(buy: str | Column, ad: str | Column, game: str | Column, missing_as_zero: bool = False) -> Column:
    """Sum of the three click counts; null when any of them is missing, unless
    ``missing_as_zero`` counts a missing log as no clicks."""
    parts = [_col(c) for c in (buy, ad, game)]
    if missing_as_zero:
        parts = [F.coalesce(c, F.lit(0)) for c in parts]
    return parts[0] + parts[1] + parts[2]


def is_id_text(text: str | Column) -> Column:
    """True when the text is a number as the chat exports write ids (' 12 ', '12.0', '-3')."""
    return F.coalesce(_col(text).rlike(ID_TEXT_PATTERN), F.lit(False))


def id_from_text(text: str | Column) -> Column:
    """The integer an id text names, truncated toward zero; null for invalid text."""
    integer_part = F.regexp_extract(_col(text), r"^\s*([+-]?[0-9]+)", 1)
    return F.when(is_id_text(text), integer_part.try_cast("decimal(38,0)").try_cast("long"))


def is_blank(text: str | Column) -> Column:
    """True for a non-null text that is empty or white space only."""
    return _col(text).rlike(r"^\s*$")


def format_label(template: str, *cols: str | Column) -> Column:
    """Label text from a printf-style template, such as ``actual:%d`` or a map marker's text."""
    return F.format_string(template, *[_col(c) for c in cols])
