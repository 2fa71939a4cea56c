"""The profile and its direct derivatives on a worked example."""

import pytest

from playerpulse.plans import modelling, profile, teams

from .frames import profile_case

COLS = ["user_id", "age", "team_id", "platform_type", "strength", "price_sum", "buy_clicks_count",
        "hit_count", "game_clicks_count", "ad_clicks_count", "hit_rate", "ranking_class", "total_clicks"]
EXPECTED = {
    1: (34, 10, "iphone", 0.5, 5.0, 2, 1, 4, 2, 0.25, 1, 8),
    2: (39, 10, "android", 0.5, 0.0, 1, 1, 10, 1, 0.1, 0, 12),
    3: (24, None, "android", None, None, None, 1, 2, None, 0.5, 1, None),
    4: (None, 0, "linux", 0.1, 1.0, 1, 1, 5, 1, 0.2, 1, 7),
    5: (54, None, None, None, None, None, None, None, None, None, 0, None),
    6: (None, 30, "mac", None, None, None, 0, 4, None, 0.0, 0, None),
    7: (None, None, None, None, None, None, None, None, 1, None, 0, None),
}


@pytest.fixture(scope="module")
def case(spark):
    return profile_case(spark)


@pytest.fixture(scope="module")
def built(case):
    return profile.build_user_profile(case, as_of_year=2024)


def test_profile_worked_example(built):
    rows = {r["user_id"]: tuple(r[c] for c in COLS[1:]) for r in built.select(*COLS).collect()}
    assert rows == EXPECTED


def test_profile_columns_and_types(built):
    assert built.columns == list(profile.PROFILE_COLUMNS)
    types = dict(built.dtypes)
    assert types["age"] == "int" and types["ranking_class"] == "int" and types["total_clicks"] == "bigint"


def test_team_user_count(case):
    got = {r["team_id"]: r["users_count"] for r in profile.build_team_user_count(case).collect()}
    assert got == {0: 1, 10: 2, 20: 0, 30: 1}


def test_team_ranking_skips_placeholder_and_missing_totals(built):
    ranked = [tuple(r) for r in teams.build_most_active_teams(built).orderBy("rank").collect()]
    assert ranked == [(0, 10, 20), (1, 30, 0)]


def test_category_codes_in_code_point_order(built):
    codes = {(r["column_name"], r["value"]): r["code"] for r in modelling.build_category_codes(built).collect()}
    assert [codes[("platform_type", v)] for v in ["No Platform", "android", "iphone", "linux", "mac"]] == [0, 1, 2, 3, 4]
    assert [codes[("country", v)] for v in ["DE", "No Country", "US"]] == [0, 1, 2]


def test_cleaning_steps(built):
    m = modelling.clean(built)
    assert sorted(r["user_id"] for r in m.active.collect()) == [1, 2, 3, 4, 6]
    assert (m.lower, m.upper) == pytest.approx((-0.125, 0.475))
    assert sorted(r["user_id"] for r in m.modelling.collect()) == [1, 2]


def test_inactive_users(built):
    assert sorted(r["user_id"] for r in modelling.build_inactive_users(built).collect()) == [5, 7]


def test_repeated_registration_and_team_rows_multiply(spark, case):
    from .frames import frame
    users = case.users.unionByName(frame(spark, "users", [(1, None, "FR")], ["user_id", "dob", "country"]))
    team_rows = case.teams.unionByName(frame(spark, "teams", [(10, 0.6)], ["team_id", "strength"]))
    t = case.__class__(users, case.user_sessions, team_rows, case.buy_clicks, case.game_clicks, case.ad_clicks)
    built = profile.build_user_profile(t, as_of_year=2024)
    assert built.where("user_id = 1").count() == 4
    assert built.where("user_id = 2").count() == 2


def test_repartitioning_changes_nothing(case, built):
    shuffled = case.__class__(*[df.repartition(5) for df in (
        case.users, case.user_sessions, case.teams, case.buy_clicks, case.game_clicks, case.ad_clicks)])
    again = profile.build_user_profile(shuffled, as_of_year=2024)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, built.collect()))
