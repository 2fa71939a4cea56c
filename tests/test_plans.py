"""Physical plan checks: jobs stay in the JVM, heavy plans never funnel into one partition,
and scans read only the columns they need with filters pushed into the Parquet reader."""

import contextlib
import io

import pytest

from playerpulse.plans import profile, statistics, teams

from .jobs import JOBS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf001, name):
    text = plan_text(JOBS[name](spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("job", [profile.user_profile, profile.game_rollup, profile.first_session_per_user,
                                 profile.users_only_in_logs, teams.team_click_totals, statistics.platform_means])
def test_player_and_click_plans_never_use_one_partition(spark, sf001, job):
    assert "SinglePartition" not in plan_text(job(spark, sf001))


def test_profile_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(profile.profile_of(spark, sf001))
    assert "ReadSchema: struct<click_id:bigint,user_id:bigint,is_hit:int>" in text
    assert "ReadSchema: struct<user_id:bigint,ad_id:bigint>" in text
    assert text.count("PushedFilters: [IsNotNull(user_id)]") >= 4
    assert "BroadcastHashJoin" in text


def test_player_places_read_no_click_log(spark, sf001):
    from playerpulse.plans import geography, statistics

    for job in (geography.user_coordinates, geography.user_geo_distribution, geography.geo_grid_distribution, statistics.platform_share):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "click_id" not in plan and "tx_id" not in plan
        files = " ".join(job(spark, sf001).inputFiles())
        assert "_clicks" not in files and "user_sessions" in files
