"""Key and quality operators on small made-up tables."""

from pyspark.sql import functions as F

from salesmart.operators.keys import insert_if_absent, resolve_ids, with_dense_ids, with_sequence_ids
from salesmart.operators.quality import check_foreign_keys, check_unique, reconcile


def _lookups(spark):
    return {
        "Branch": spark.createDataFrame([(1, "A"), (2, "B"), (3, "A")], "branch_id long, branch_name string"),
        "City": spark.createDataFrame([(1, "X")], "city_id long, city_name string"),
        "Customer": spark.createDataFrame([(1, "Member", "Male"), (2, "Member", "Male")],
                                          "customer_id long, customer_type string, gender string"),
        "ProductLine": spark.createDataFrame([(1, "P")], "product_line_id long, product_line_name string"),
        "Payment": spark.createDataFrame([(1, "Cash")], "payment_id long, payment_type string"),
    }


def test_resolve_ids_takes_the_smallest_id_and_keeps_unknown_labels(spark):
    rows = spark.createDataFrame(
        [("i1", "A", "X", "Member", "Male", "P", "Cash"), ("i2", "Z", "X", "Member", "Female", "P", "Card")],
        "invoice_id string, branch string, city string, customer_type string, gender string, product_line string, payment string")
    out = {r.invoice_id: r for r in resolve_ids(rows, _lookups(spark)).collect()}
    assert len(out) == 2
    assert (out["i1"].branch_id, out["i1"].customer_id) == (1, 1)
    assert (out["i2"].branch_id, out["i2"].customer_id, out["i2"].payment_id) == (None, None, None)


def test_insert_if_absent_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("i1", 1)], "invoice_id string, v int")
    new = spark.createDataFrame([("i1", 9), ("i2", 2)], "invoice_id string, v int")
    assert [tuple(r) for r in insert_if_absent(new, stored, ["invoice_id"]).collect()] == [("i2", 2)]


def test_dense_ids_follow_binary_order_above_the_maximum(spark):
    members = spark.createDataFrame([("a",), ("Z",), ("É",), ("z",)], "branch_name string")
    got = [tuple(r) for r in with_dense_ids(members, "branch_id", ["branch_name"], 10).orderBy("branch_id").collect()]
    assert got == [(11, "Z"), (12, "a"), (13, "z"), (14, "É")]


def test_sequence_ids_are_dense_and_unique_across_partitions(spark):
    rows = spark.range(0, 1000, numPartitions=7).select(F.col("id").cast("string").alias("k"))
    ids = [r.n for r in with_sequence_ids(rows, "n", 5).collect()]
    assert sorted(ids) == list(range(6, 1006))
    ordered = with_sequence_ids(rows, "n", 0, ["k"]).orderBy("n").collect()
    assert [r.k for r in ordered] == sorted(r.k for r in ordered)


def test_unique_foreign_key_and_reconcile_checks(spark):
    lookups = _lookups(spark)
    dup = {r.key_value for r in check_unique({"Branch": lookups["Branch"]}).collect()}
    assert dup == {"A"}
    sales = spark.createDataFrame(
        [(1, "i1", 1, 1, 1, 1, 1), (2, "i2", 9, 1, 1, 1, None)],
        "sale_id long, invoice_id string, branch_id long, city_id long, customer_id long, product_line_id long, payment_id long")
    found = [tuple(r) for r in check_foreign_keys({"Sales": sales, **lookups}).collect()]
    assert found == [("Sales", "branch_id", "i2", 9)]
    star = spark.createDataFrame([("i1", 1), ("i2", 2), ("i4", 4)], "invoice_id string, total int")
    want = spark.createDataFrame([("i1", 1), ("i2", 3), ("i3", 3)], "invoice_id string, total int")
    issues = {r.invoice_id: r.issue for r in reconcile(star, want, ["total"]).collect()}
    assert issues == {"i2": "different", "i3": "missing_in_star", "i4": "extra_in_star"}
