import io
import os
import urllib.error
import urllib.request
from types import SimpleNamespace

from salesmart.operators.audit import load_history
from salesmart.plans.fetch import fetch_sales_batches
from salesmart.sources.http import RESPONSE_SCHEMA, HttpCsvSource, parse_bodies
from salesmart.sources.tables import Warehouse
from tests.fixtures import EDGE_LINES, HEADER


def test_each_good_answer_lands_byte_for_byte_and_every_fetch_is_a_run(spark, scratch):
    # Made-up feed answers: two equal bodies (one without a final newline,
    # one with CRLF), an error page and a timeout.
    crlf = HEADER + "\r\n" + EDGE_LINES[0] + "\r\n"
    plain = HEADER + "\n" + EDGE_LINES[0]
    rows = [(1, 200, crlf), (2, 200, plain), (3, 200, plain), (4, 429, "slow down"), (5, None, None)]
    responses = spark.createDataFrame(rows, "response_id long, http_status int, body string")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    landing = os.path.join(scratch, "landing")
    out = {r.response_id: r for r in fetch_sales_batches(wh, responses, landing).collect()}
    assert [out[i].landed for i in range(1, 6)] == [True, True, True, False, False]
    assert (out[4].error, out[5].error) == ("HTTP 429", "no response")
    names = {out[i].file_name for i in (1, 2, 3)}
    assert len(names) == 3 and sorted(os.listdir(landing)) == sorted(names)
    for i, body in [(1, crlf), (2, plain), (3, plain)]:
        with open(os.path.join(landing, out[i].file_name), "rb") as f:
            assert f.read() == body.encode("utf-8")
    history = load_history(wh.table("load_events")).collect()
    assert len(history) == 5
    assert sorted(r.status for r in history) == ["failed", "failed", "success", "success", "success"]
    assert sorted(r.row_count for r in history if r.status == "success") == [1, 1, 1]


def test_live_answers_are_asked_for_once_and_go_through_landing_and_audit(spark, scratch, monkeypatch):
    # A stand-in for the network: one made-up feed answers, one is too busy.
    asked = []

    def answer(request, timeout):
        asked.append(request.full_url)
        if "busy" in request.full_url:
            raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, io.BytesIO())
        reply = io.BytesIO((HEADER + "\n" + EDGE_LINES[0] + "\n").encode())
        reply.status, reply.headers = 200, SimpleNamespace(get=lambda _name: "text/csv")
        return reply

    monkeypatch.setattr(urllib.request, "urlopen", answer)
    reader = HttpCsvSource({"urls": "http://good.invalid/\nhttp://busy.invalid/"}).reader(None)
    answers = spark.createDataFrame([row for part in reader.partitions() for row in reader.read(part)], RESPONSE_SCHEMA)
    assert asked == ["http://good.invalid/", "http://busy.invalid/"]
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    out = fetch_sales_batches(wh, answers, os.path.join(scratch, "landing")).orderBy("response_id").collect()
    assert [(r.landed, r.row_count, r.error) for r in out] == [(True, 1, None), (False, None, "HTTP 503")]
    assert parse_bodies(answers).count() == 1
    runs = load_history(wh.table("load_events")).orderBy("load_id").collect()
    assert [r.status for r in runs] == ["success", "failed"] and all(r.start_time < r.end_time for r in runs)
