"""Plan properties: filters reach the scan, no row-at-a-time Python, results ignore
partitioning."""

from panelcast.operators import cohort, grid, readings
from panelcast.plans import panel as pp
from panelcast.plans import readings as rp


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recent_history_filter_is_pushed_to_the_scan(spark, data_root):
    text = plan_text(pp.recent_history(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(ds), GreaterThanOrEqual(ds" in text


def test_projection_is_pruned(spark, data_root):
    text = plan_text(pp.slice_panel(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<id:bigint,unique_id:string,ds:timestamp,y:double" in text
    assert "humidity" not in text.split("ReadSchema")[1].split(">")[0]


def test_no_python_udfs_in_relational_queries(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in [rp.impute_series(spark, d), rp.group_series(spark, d), pp.design_matrix(spark, d)]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_results_ignore_partition_count(spark, data_root):
    d = f"{data_root}/sf0.001"
    before = sorted(map(tuple, rp.group_series(spark, d).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, rp.group_series(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert [r[:2] + (round(r[2], 9),) + r[3:] for r in before] == [
        r[:2] + (round(r[2], 9),) + r[3:] for r in after]


def test_panel_features_use_one_exchange(spark, data_root):
    text = plan_text(pp.design_matrix(spark, f"{data_root}/sf0.001"))
    # with AQE the final plan wraps stages; count the shuffle exchanges in the plan text
    assert text.count("Exchange hashpartitioning") <= 1
    assert "SortAggregate" not in text


def test_reading_dedupe_is_a_hash_aggregate(spark, data_root):
    text = plan_text(rp.dedupe_readings(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "hashpartitioning(meter_id" in text and ", ts" in text.split("hashpartitioning(meter_id")[1][:80]


def test_dedupe_spreads_many_readings_over_more_tasks(spark):
    """A task holds its readings in memory, so their number sets the number of tasks, whatever the session's own is."""
    rows = spark.range(1000).selectExpr("cast(id % 7 as string) meter_id", "timestamp_seconds(id div 2) ts", "double(id) value", "id load_seq")
    few, many = readings.dedupe_readings(rows, 1000), readings.dedupe_readings(rows, 40 * readings.ROWS_PER_TASK)
    assert "hashpartitioning(meter_id" in plan_text(many) and ", 40)" in plan_text(many) and ", 40)" not in plan_text(few)
    assert sorted(few.collect()) == sorted(many.collect())


def test_many_readings_are_dealt_before_they_are_grouped(spark):
    """Grouped where they are scanned, a task would hold as many readings as its part of a file has."""
    rows = spark.range(1000).selectExpr("cast(id % 7 as string) meter_id", "timestamp_seconds(id div 2) ts", "double(id) value", "id load_seq")
    text = plan_text(readings.dedupe_readings(rows, 2 * readings.ROWS_PER_TASK))
    assert "HashAggregate" not in text.split("Exchange hashpartitioning(meter_id")[1]


def test_cadence_counts_days_where_the_readings_are(spark):
    """Days are counted in as many tasks as the readings need; shuffled again, they would go to the session's number of tasks."""
    rows = spark.range(1000).selectExpr("cast(id % 7 as string) meter_id", "timestamp_seconds(id div 2 * 900) ts", "double(id) value", "id load_seq")
    few, many = (readings.meter_cadence(readings.dedupe_readings(rows, n, by_day=True)) for n in (1000, 40 * readings.ROWS_PER_TASK))
    assert ", 40)" in plan_text(many) and plan_text(many).count("Exchange") == 2
    plain = readings.meter_cadence(readings.dedupe_readings(rows))
    assert sorted(few.collect()) == sorted(many.collect()) == sorted(plain.collect())
    assert [tuple(r)[:3] for r in plain.where("meter_id = '0'").collect()] == [("0", 143, 6)]


def test_large_grids_are_filled_in_more_tasks(spark):
    """The fills sort a task's slots in memory, so their number sets the number of tasks."""
    slots = spark.range(1000).selectExpr("cast(id % 7 as string) meter_id", "timestamp_seconds(id div 7 * 1800) ts",
                                         "if(id % 3 = 0, null, double(id)) value")
    few, many = (grid.impute_series(grid.dealt(slots, n, "meter_id"), 2) for n in (1000, 40 * grid.SLOTS_PER_TASK))
    assert plan_text(many).count("Exchange") == plan_text(few).count("Exchange") == 1
    assert "hashpartitioning(meter_id" in plan_text(many) and ", 40)" in plan_text(many) and ", 40)" not in plan_text(few)
    assert sorted(few.collect()) == sorted(many.collect())


def test_seen_slots_are_counted_by_day(spark):
    """Repeated readings count once, and tasks hold a group for each day, not for each reading."""
    rows = spark.range(300).selectExpr("'a' meter_id", "timestamp_seconds(id div 2 * 1800) ts", "1.0D value")
    members = spark.sql("select 'a' meter_id, date'1970-01-01' window_start, date'1970-01-05' window_end")
    ratio = cohort.missing_ratio(rows, members)
    assert [tuple(r)[:3] for r in ratio.collect()] == [("a", 4 * 48 + 1, 4 * 48 + 1 - 150)]
    assert "bit_or" in plan_text(ratio) and "distinct" not in plan_text(ratio)
