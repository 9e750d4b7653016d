"""Input that must not be cut, lost or rounded twice. All of it is made up."""

import datetime as dt
import os

from fixtures import EDGE_LINES, HEADER, lines_df, with_cell
from pyspark.sql import Row

from salesmart.functions import parse_time
from salesmart.functions.parse import COMPARE_DECIMAL
from salesmart.operators import audit, clean, quality
from salesmart.sources import http, landing


def test_http_bodies_keep_every_line(spark):
    lines = [EDGE_LINES[0], with_cell(EDGE_LINES[1], "city", "Yan\rgon"), with_cell(EDGE_LINES[2], "city", "x" * 200_000), with_cell(EDGE_LINES[3], "city", '"a, ""b""\nc"'), EDGE_LINES[5]]
    body = "\r\n".join([HEADER, *lines, '006-60-6000,"cut'])
    rows = http.parse_bodies(spark.createDataFrame([Row(response_id=1, http_status=200, body=body)])).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [1, 2, 3, 4, 5, 6]
    assert [r.city for r in rows[1:4]] == ["Yan\rgon", "x" * 200_000, 'a, "b"\nc'] and rows[5].branch == "cut"


def test_measures_are_rounded_once(spark):
    line = with_cell(with_cell(EDGE_LINES[0], "unit_price", "1.00499999"), "rating", "99.949999")
    lines = lines_df(spark, {"a.csv": [line]})
    stored = clean.conform_types(clean.clean_sales(lines, COMPARE_DECIMAL)).first()
    assert (str(stored.unit_price), str(stored.rating)) == ("1.00", "99.9")
    assert quality.check_type_range(lines).count() == 0


def test_landing_times_are_utc_in_any_session(spark, scratch):
    at = dt.datetime(2019, 5, 1, 2, 30)
    zone = spark.conf.get("spark.sql.session.timeZone")
    landing.land_bodies(spark.createDataFrame([("a.csv", "x", at)], "file_name string, body string, mtime timestamp_ntz"), scratch).collect()
    assert os.listdir(scratch) == ["a.csv"]
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.landed_at for r in landing.list_landing(spark, scratch).collect()] == [at]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_run_durations(spark):
    at = lambda s: dt.datetime(2019, 5, 1, 0, 0) + dt.timedelta(seconds=s)
    rows = [("d", "t", at(0), at(10), "success"), ("d", "t", at(0), at(3.5), "failed"), ("d", "t", at(0), None, "in_progress"), ("e", "t", at(0), None, "in_progress")]
    history = spark.createDataFrame(rows, "dag_id string, task_id string, start_time timestamp_ntz, end_time timestamp_ntz, status string")
    found = {tuple(r) for r in audit.run_durations(history).collect()}
    assert found == {("d", "t", 3, 1, 1, 6.75), ("e", "t", 1, 0, 0, None)}
