"""Reference SQL for the jobs whose result plain SQL can state.

Each ``<name>.sql`` file beside this module computes what job ``name`` returns, written for
DuckDB over the input tables registered as views under their own names. A file may start
with ``-- needs: a, b``; the loader then defines those results as common table expressions
in front of it. Tests run the SQL and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _needs(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- needs:"):
        return [n.strip() for n in first.split(":", 1)[1].split(",") if n.strip()]
    return []


def load(name: str) -> str:
    """The complete statement for ``name``, with the results it builds on defined in front."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs((HERE / f"{n}.sql").read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(
        f"{dep} AS (\n{(HERE / f'{dep}.sql').read_text().strip().rstrip(';')}\n)" for dep in order
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
