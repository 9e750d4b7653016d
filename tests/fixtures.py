"""Small hand-built inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from salesmart.schemas import DATA_COLUMNS, RAW_ROW_SCHEMA

HEADER = ("Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,"
          "Date,Time,Payment,cogs,gross margin percentage,gross income,Rating")

# Seven lines: an exact repeat, an invoice conflict, a missing rating, an
# 'N/A' city and a line whose invoice only appears once.
EDGE_LINES = [
    "001-10-1000,A,Yangon,Member,Female,Health and beauty,20.10,1,1.005,21.105,2/1/2019,6:05,Ewallet,20.10,4.76,1.005,9.1",
    "001-10-1000,A,Yangon,Member,Female,Health and beauty,20.10,1,1.005,21.105,2/1/2019,6:05,Ewallet,20.10,4.76,1.005,9.1",
    "002-20-2000,B,Mandalay,Normal,Male,Sports and travel,100.00,10,50.0,1050.0,4/29/2019,23:55,Cash,1000.02,4.76,49.98,10.0",
    "002-20-2000,C,Naypyitaw,Normal,Female,Food and beverages,10.00,1,0.5,10.5,3/6/2019,12:00,Credit card,10.00,4.76,0.5,4.0",
    "003-30-3000,A,Yangon,Member,Male,Home and lifestyle,10.00,2,1.0,21.0,3/7/2019,9:30,Cash,20.00,4.76,1.0,",
    "004-40-4000,A,N/A,Member,Male,Home and lifestyle,10.00,2,1.0,21.0,3/7/2019,9:30,Cash,20.00,4.76,1.0,5.0",
    "005-50-5000,A,Yangon,Member,Female,Health and beauty,10.00,3,1.5,31.5,3/6/2019,6:05,Cash,30.00,4.76,1.5,7.5",
]


def line_rows(file_name: str, lines: list[str]) -> list[tuple]:
    """Landed-line tuples; empty cells and null tokens stay as text here."""
    rows = []
    for i, text in enumerate(lines, start=1):
        cells = text.split(",")
        rows.append((file_name, i, *[c if c != "" else None for c in cells]))
    return rows


def lines_df(spark, files: dict[str, list[str]]):
    rows = [r for name, lines in files.items() for r in line_rows(name, lines)]
    return spark.createDataFrame(rows, RAW_ROW_SCHEMA)


def manifest_df(spark, names: list[str], start: dt.datetime = dt.datetime(2019, 5, 1, 2, 0)):
    rows = [(n, start + dt.timedelta(days=i), HEADER, 1000 + i) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_name string, landed_at timestamp_ntz, header string, size_bytes bigint")


def with_cell(line: str, column: str, value: str) -> str:
    cells = line.split(",")
    cells[DATA_COLUMNS.index(column)] = value
    return ",".join(cells)
