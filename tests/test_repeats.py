"""Files that land again under a new name, against a comparison of all files."""

import datetime as dt
import random

from salesmart.operators.repeats import relanded_files
from salesmart.schemas import RAW_ROW_SCHEMA

MANIFEST = "file_name string, landed_at timestamp_ntz, size_bytes bigint"


def brute_force(held, arrival):
    found = set()
    for name, lines in held.items():
        earlier = [(-len(lines & held[o]), arrival[o], o) for o in held if arrival[o] < arrival[name] and lines & held[o]]
        if earlier:
            same, _, other = min(earlier)
            found.add((name, len(lines), other, -same))
    return found


def test_equals_a_comparison_of_all_files(spark):
    rng = random.Random(5)
    pool = [tuple(rng.choice(["", None, "a", "a,b", "1"]) for _ in range(17)) for _ in range(60)]
    files = {f"f{i:02}.csv": [rng.choice(pool[: rng.choice([3, 60])]) for _ in range(rng.randint(0, 12))] for i in range(40)}
    files["copy.csv"] = list(files["f07.csv"]) * 2
    names = sorted(files, key=lambda n: rng.random())
    days = {n: dt.datetime(2019, 3, 1) + dt.timedelta(days=i // 2) for i, n in enumerate(names)}  # two files land at once
    rows = [(n, i, *cells) for n, lines in files.items() for i, cells in enumerate(lines, 1)]
    lines = spark.createDataFrame(rows, RAW_ROW_SCHEMA)
    manifest = spark.createDataFrame([(n, days[n], 1) for n in names], MANIFEST)
    held = {n: {tuple(c or "" for c in cells) for cells in x} for n, x in files.items()}
    want = brute_force(held, {n: (days[n], n) for n in names})
    for common in (50, 5, 1):
        assert {tuple(r) for r in relanded_files(lines.union(lines), manifest, common).collect()} == want
    assert relanded_files(lines.limit(0), manifest).count() == 0


def test_a_line_in_every_file_makes_no_pair_of_files(spark):
    cells = ("x",) * 17
    lines = spark.createDataFrame([(f"f{i:04}.csv", n, *(cells if n == 1 else (str(i),) * 17)) for i in range(1500) for n in (1, 2)], RAW_ROW_SCHEMA)
    manifest = spark.createDataFrame([(f"f{i:04}.csv", dt.datetime(2019, 3, 1), 1) for i in range(1500)], MANIFEST)
    found = relanded_files(lines, manifest).collect()
    assert {(r.distinct_rows, r.earlier_file, r.shared_rows) for r in found} == {(2, "f0000.csv", 1)} and len(found) == 1499
