"""The report job writes eleven tables; a rerun replaces what readers see
without touching the earlier run."""

from pyspark.sql import functions as F

from tagtally.plans.reports import latest_run, read_report, run_reports
from tagtally.sources.tables import read_title_rows

from tests.conftest import data_dir


def test_rerun_replaces_tables(spark, scratch):
    rows = read_title_rows(spark, f"{data_dir()}/sf0.001/title_rows.parquet")
    first = {r.report: r.n_rows for r in run_reports(spark, rows, scratch).collect()}
    run1 = latest_run(spark, scratch)
    second = {r.report: r.n_rows for r in run_reports(spark, rows, scratch).collect()}
    run2 = latest_run(spark, scratch)
    assert first == second and run2 > run1
    assert len(first) == 11 and first["score_by_episode_bucket"] == 5
    assert all(v <= 10 for k, v in first.items() if k.startswith("top_"))
    for name, n in second.items():
        assert read_report(spark, scratch, name).count() == n
    log = spark.read.parquet(f"{scratch}/_runs")
    assert log.select("run_id").distinct().count() == 2
    assert log.filter(F.col("run_id") == run1).count() == 11
