from salesmart.operators import clean, keys, quality
from salesmart.plans.ingest import judge_batch
from tests.fixtures import EDGE_LINES, lines_df, manifest_df, with_cell


def test_edge_file_counts(spark):
    lines = lines_df(spark, {"a.csv": EDGE_LINES})
    assert lines.count() == 7
    assert clean.drop_incomplete(lines).count() == 5
    distinct = clean.distinct_rows(clean.drop_incomplete(lines)).collect()
    assert len(distinct) == 4
    first = [r for r in distinct if r.invoice_id == "001-10-1000"][0]
    assert (first.line_no, first.copies) == (1, 2)


def test_measures_compare_by_value_within_file_only(spark):
    a = EDGE_LINES[0]
    b = with_cell(with_cell(a, "quantity", "1.0"), "total", "21.1050")
    lines = lines_df(spark, {"a.csv": [a, b], "b.csv": [a]})
    out = clean.distinct_rows(clean.drop_incomplete(lines)).collect()
    assert sorted((r.feed_file, r.copies) for r in out) == [("a.csv", 2), ("b.csv", 1)]


def test_clean_sales_converts(spark):
    lines = lines_df(spark, {"a.csv": [with_cell(EDGE_LINES[0], "quantity", "7.0")]})
    r = clean.clean_sales(lines).first()
    assert r.quantity == 7 and str(r.total) == "21.1050" and r.time == "06:05:00"


def test_first_row_per_key_prefers_earliest_file(spark):
    lines = lines_df(spark, {"late.csv": [EDGE_LINES[3]], "early.csv": [EDGE_LINES[2]]})
    files = manifest_df(spark, ["early.csv", "late.csv"])
    out = keys.first_row_per_key(clean.clean_sales(lines), files).collect()
    assert len(out) == 1 and out[0].branch == "B" and out[0].feed_file == "early.csv"


def test_header_bom_and_rename(spark):
    files = spark.createDataFrame(
        [("x.csv", "\u00ef\u00bb\u00bfInvoice ID,Branch"), ("y.csv", "\ufeffDate,Odd name")],
        "file_name string, header string")
    heads = {r.file_name: (r.columns, r.has_bom) for r in clean.header_columns(files).collect()}
    assert heads == {"x.csv": (["Invoice ID", "Branch"], True), "y.csv": (["Date", "Odd name"], True)}
    names = sorted((r.file_name, r.position, r.column_name) for r in clean.rename_columns(files).collect())
    assert names == [("x.csv", 1, "invoice_id"), ("x.csv", 2, "branch"), ("y.csv", 1, "date"), ("y.csv", 2, "Odd name")]


def test_quality_rules_flag_bad_cells(spark):
    base = EDGE_LINES[6]
    bad = [
        with_cell(base, "branch", "UNASSIGNED-BR"),
        with_cell(base, "rating", "99.95"),
        with_cell(base, "date", "2/30/2019"),
        with_cell(base, "time", "25:00"),
        with_cell(base, "branch", "A" + " " * 20),
    ]
    lines = lines_df(spark, {"bad.csv": bad})
    lengths = [(r.line_no, r.column_name) for r in quality.check_length(lines).collect()]
    assert lengths == [(1, "branch")]
    types = sorted((r.line_no, r.column_name) for r in quality.check_type_range(lines).collect())
    assert types == [(2, "rating"), (3, "date"), (4, "time")]
    nulls = quality.check_not_null(lines_df(spark, {"n.csv": EDGE_LINES})).collect()
    assert sorted((r.line_no, r.column_name) for r in nulls) == [(5, "rating"), (6, "city")]


def test_a_batch_accepts_only_clean_files(spark):
    lines = lines_df(spark, {"ok.csv": EDGE_LINES, "bad.csv": [with_cell(EDGE_LINES[6], "rating", "99.95")]})
    files = manifest_df(spark, ["ok.csv", "bad.csv", "empty.csv"])
    got = {r.file_name: (r.rows, r.clean_rows, r.violations, r.accepted) for r in judge_batch(lines, files)[1].collect()}
    assert got == {"ok.csv": (7, 4, 0, True), "bad.csv": (1, 1, 1, False), "empty.csv": (0, 0, 0, True)}


def test_stored_copies_of_a_line_change_no_verdict_or_cleaned_line(spark):
    lines = lines_df(spark, {"ok.csv": EDGE_LINES})
    doubled = lines.unionByName(lines.where("line_no IN (1, 3)"))
    files = manifest_df(spark, ["ok.csv"])
    assert judge_batch(doubled, files)[1].collect() == judge_batch(lines, files)[1].collect()
    assert sorted(map(tuple, clean.clean_sales(doubled).collect())) == sorted(map(tuple, clean.clean_sales(lines).collect()))


def test_only_lines_that_may_repeat_are_shuffled(spark, monkeypatch):
    lines = clean.drop_incomplete(lines_df(spark, {"a.csv": EDGE_LINES, "b.csv": EDGE_LINES + [with_cell(EDGE_LINES[0], "rating", "9.10")]}))
    kept = clean.stored_columns()
    want = sorted(clean.distinct_rows(lines, kept).drop("copies").collect())
    found = clean.first_lines(lines, kept)
    assert sorted(found.collect()) == want and len(want) == 8
    alone = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate")[0]
    assert "LeftAnti" in alone  # the lines that are alone are in no aggregate
    monkeypatch.setattr(clean, "LOOKED_UP", -1)
    assert sorted(clean.first_lines(lines, kept).collect()) == want
