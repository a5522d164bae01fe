"""Plan shapes that matter at scale: no Python in the hot path, pushed-down
filters, pruned scans, top-k without a full sort, map-side group limits."""

from tagtally.plans import catalogue_jobs, list_jobs

from tests.conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_catalogue_reports_have_no_python(spark):
    folder = f"{data_dir()}/sf0.01"
    for job in (catalogue_jobs.tag_stats, catalogue_jobs.cotag_matrix, catalogue_jobs.score_by_source,
                catalogue_jobs.top_items_per_tag, list_jobs.list_counts_by_title, list_jobs.status_transitions):
        p = plan(job(spark, folder))
        assert "PythonUDF" not in p and "EvalPython" not in p and "FlatMapGroupsInPandas" not in p, job.__name__


def test_top_items_is_take_ordered(spark):
    from tagtally.operators.items import top_items
    df = top_items(catalogue_jobs.current(spark, f"{data_dir()}/sf0.01"))
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().sparkPlan().toString()


def test_per_group_limit_runs_map_side(spark):
    p = catalogue_jobs.top_items_per_source(spark, f"{data_dir()}/sf0.01")._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p


def test_as_of_filter_reaches_the_scan(spark):
    p = plan(list_jobs.list_state_as_of(spark, f"{data_dir()}/sf0.01"))
    assert "PushedFilters: [IsNotNull(received_at), LessThan(received_at" in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(catalogue_jobs.distinct_tags(spark, f"{data_dir()}/sf0.01"))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    columns = scan[scan.index("[") + 1:scan.index("]")]
    assert sorted(c.split("#")[0] for c in columns.split(",")) == ["anime_id", "crawled_at", "drop_file", "genres"]


def test_no_query_plans_a_cartesian_product(spark):
    import inspect
    folder = f"{data_dir()}/sf0.01"
    eager = {"title_score_model", "user_title_recommendations", "catalogue_report_run", "co_watched_titles"}
    for module in (catalogue_jobs, list_jobs):
        for name, job in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(job).parameters)
            if job.__module__ != module.__name__ or params != ["spark", "folder"] or name in eager:
                continue
            p = plan(job(spark, folder))
            assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, name


def test_a_hot_title_is_split_in_joins_to_the_catalogue(spark):
    low = {"spark.sql.shuffle.partitions": "64", "spark.sql.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
           "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
           "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        for job in (list_jobs.user_tag_affinity, list_jobs.episode_progress_anomalies, list_jobs.monthly_tag_activity):
            df = job(spark, f"{data_dir()}/sf0.1")
            df.collect()
            assert "skew=true" in plan(df), job.__name__
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
