"""HTTP CSV feeds.

``HttpCsvSource`` is a Python data source: each request is one input
partition, fetched on an executor, yielding ``(response_id, url,
http_status, content_type, body)``. ``parse_bodies`` turns answers of that
shape (fetched live or recorded) into landed lines bound by header name,
and ``fetch_outcomes`` judges every answer as a load run.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from salesmart.schemas import DATA_COLUMNS, HEADER_MAP, MISDECODED_BOM, NULL_TOKENS, REAL_BOM

RESPONSE_SCHEMA = "response_id bigint, url string, http_status int, content_type string, body string"

BODY_LINE_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in DATA_COLUMNS]
)

_NULLS = frozenset(NULL_TOKENS)


class _Request(InputPartition):
    def __init__(self, response_id: int, url: str):
        super().__init__(response_id)
        self.response_id = response_id
        self.url = url


class _HttpReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = [u for u in options.get("urls", "").split("\n") if u]
        self.timeout = float(options.get("timeout", "30"))
        self.headers = {k[len("header."):]: v for k, v in options.items() if k.startswith("header.")}

    def partitions(self):
        return [_Request(i + 1, u) for i, u in enumerate(self.urls)]

    def read(self, partition: _Request):
        import urllib.error
        import urllib.request

        req = urllib.request.Request(partition.url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                body = resp.read().decode("utf-8", errors="replace")
                yield (partition.response_id, partition.url, resp.status, resp.headers.get("Content-Type"), body)
        except urllib.error.HTTPError as e:
            yield (partition.response_id, partition.url, e.code, e.headers.get("Content-Type"), None)
        except (urllib.error.URLError, TimeoutError, OSError):
            yield (partition.response_id, partition.url, None, None, None)


class HttpCsvSource(DataSource):
    """``spark.read.format("http_csv").option("urls", "...\\n...")``: one
    request per partition; credentials go in ``header.<Name>`` options."""

    @classmethod
    def name(cls) -> str:
        return "http_csv"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _HttpReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(HttpCsvSource)


def body_parser(header_map: dict[str, str], columns: list[str], null_tokens: frozenset,
                bom_texts: tuple[str, str]):
    """A self-contained ``mapInPandas`` function (shipped by value to the
    workers) that parses headed CSV bodies into rows bound by header name."""

    field = re.compile(r'(?:"((?:[^"]++|"")*+)(?:"|\Z))?([^,\n]*+)(,|\n|\Z)')

    def records(text: str):
        # Fields of any length; one that is cut off within its quotes is kept as it stands.
        at, record = 0, []
        while at < len(text):
            found = field.match(text, at)
            record.append((found[1] or "").replace('""', '"') + found[2])
            at = found.end()
            if found[3] != ",":
                yield record
                record = []
        if record:
            yield [*record, ""]

    def parse_body(response_id: int, body: str) -> list[tuple]:
        misdecoded, real = bom_texts
        rows, header, line_no = [], None, 0
        for record in records(body.replace("\r\n", "\n")):
            if not record or record == [""]:
                continue
            if header is None:
                names = [f.replace(misdecoded, "") for f in record]
                if names and names[0].startswith(real):
                    names[0] = names[0][1:]
                header = {header_map.get(n, n): i for i, n in enumerate(names)}
                continue
            line_no += 1
            cells = []
            for c in columns:
                i = header.get(c)
                v = record[i] if i is not None and i < len(record) else None
                cells.append(None if v is None or v in null_tokens else v)
            rows.append((response_id, line_no, *cells))
        return rows

    def parse(batches):
        out_cols = ["response_id", "line_no", *columns]
        for batch in batches:
            out = []
            for rid, body in zip(batch["response_id"], batch["body"]):
                out.extend(parse_body(int(rid), body))
            yield pd.DataFrame(out, columns=out_cols)

    return parse


def succeeded(responses: DataFrame) -> DataFrame:
    return responses.where((F.col("http_status") == 200) & F.col("body").isNotNull())


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Landed lines ``(response_id, line_no, <17 cells>)`` of every answer
    with status 200 and a body. A body is one bounded feed answer; each is
    parsed inside one task."""
    ok = succeeded(responses).select("response_id", "body")
    parser = body_parser(dict(HEADER_MAP), list(DATA_COLUMNS), _NULLS, (MISDECODED_BOM, REAL_BOM))
    return ok.mapInPandas(parser, BODY_LINE_SCHEMA)


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Judge every answer: landed or not, status, data row count, error."""
    ok = F.coalesce((F.col("http_status") == 200) & F.col("body").isNotNull(), F.lit(False))
    lines = F.split(F.col("body"), "\r?\n")
    data_lines = F.size(F.filter(F.slice(lines, 2, 1 << 30), lambda x: F.length(x) > 0))
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("http_status").isNull(), F.lit("no response"))
        .otherwise(F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
    )
    return responses.select(
        "response_id",
        ok.alias("landed"),
        F.when(ok, "success").otherwise("failed").alias("status"),
        F.when(ok, data_lines).cast("int").alias("row_count"),
        error.alias("error"),
    )
