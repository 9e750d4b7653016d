import os
from salesmart.sources.http import fetch_outcomes, parse_bodies
from tests.fixtures import EDGE_LINES, HEADER

REORDERED = "Date,Time,Invoice ID,Branch,City,Customer type,Gender,Product line,Payment,Unit price,Quantity,Tax 5%,Total,cogs,gross margin percentage,gross income,Rating"


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_http_bodies_and_outcomes(spark):
    # Made-up feed answers: a CRLF body with a cut last line, an error page,
    # a timeout and a header-only body.
    good = HEADER + "\r\n" + EDGE_LINES[0] + "\r\n\r\n" + EDGE_LINES[2][:40]
    rows = [(1, 200, good), (2, 503, "<html>busy</html>"), (3, None, None), (4, 200, HEADER)]
    responses = spark.createDataFrame(rows, "response_id long, http_status int, body string")
    lines = sorted(tuple(r)[:4] for r in parse_bodies(responses).collect())
    assert [x[:2] for x in lines] == [(1, 1), (1, 2)]
    out = {r.response_id: (r.landed, r.status, r.row_count, r.error) for r in fetch_outcomes(responses).collect()}
    assert out == {1: (True, "success", 2, None), 2: (False, "failed", None, "HTTP 503"),
                   3: (False, "failed", None, "no response"), 4: (True, "success", 0, None)}
