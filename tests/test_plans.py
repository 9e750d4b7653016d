"""Physical plan checks: small dimensions are broadcast, the hot-key
aggregation reduces map-side before its shuffle, and scans read only the
columns a report needs."""

from salesmart.operators import clean, keys
from salesmart.plans.transfer import DDS_DIMENSIONS, resolve_star_keys
from salesmart.sources.tables import Warehouse
from tests.fixtures import EDGE_LINES, lines_df, manifest_df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_joins_are_broadcast(spark, scratch):
    from salesmart.plans.nightly import nightly_load
    from salesmart.plans.transfer import star_view

    wh = Warehouse(spark, scratch)
    nightly_load(wh, lines_df(spark, {"a.csv": EDGE_LINES}), manifest_df(spark, ["a.csv"]))
    df = resolve_star_keys(star_view(wh), wh.tables(DDS_DIMENSIONS))
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_first_row_per_invoice_is_reduced_before_the_shuffle(spark):
    lines = clean.clean_sales(lines_df(spark, {"a.csv": EDGE_LINES}))
    plan = _plan(keys.first_row_per_key(lines, manifest_df(spark, ["a.csv"])))
    partial = plan.find("partial_min(struct(landed_at")
    assert partial > 0
    # The partial step sits below (after, in the printed tree) the exchange on invoice_id.
    assert plan.find("Exchange hashpartitioning(invoice_id") < partial


def test_a_first_load_does_not_shuffle_rows_to_look_for_stored_ones(spark, scratch):
    rows, wh = spark.range(10).selectExpr("cast(id as string) as invoice_id"), Warehouse(spark, scratch)
    plan = _plan(keys.insert_if_absent(rows, wh.table("Sales"), ["invoice_id"]))
    assert "Exchange" not in plan and "Join" not in plan


def test_each_line_is_shuffled_with_one_copy_of_its_text(spark):
    plan = _plan(clean.distinct_rows(lines_df(spark, {"a.csv": EDGE_LINES})))
    keys_of_shuffle = plan.split("Exchange hashpartitioning(")[1].split("ENSURE_REQUIREMENTS")[0]
    assert "feed_file" in keys_of_shuffle and "branch" not in keys_of_shuffle


def test_one_value_of_a_stage_is_read_alone(spark):
    from salesmart.session import materialize

    stage = materialize(spark.sql("SELECT id, date_add(DATE '2019-02-01', cast(id % 5 AS int)) AS day FROM range(50)"), "days", by="day")
    day = stage.where("day = DATE '2019-02-03'")
    assert day.count() == 10 and stage.count() == 50 and len(day.inputFiles()) > 0
    assert "PartitionFilters: [isnotnull(day" in _plan(day)
