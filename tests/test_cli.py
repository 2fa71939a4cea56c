"""The command-line runner."""

from playerpulse.__main__ import main
from playerpulse.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)


def test_run_writes_result(spark, sf001, scratch):
    out = f"{scratch}/cli-most-active-teams"
    assert main(["most_active_teams", sf001, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "team_id", "total_clicks"]
    assert written.count() == JOBS["most_active_teams"](spark, sf001).count()
