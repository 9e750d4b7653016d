"""Mixing, sharding, quality and token lengths against plain Python."""

import base64
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesmart.llm import jobs, mixing, quality, sharding, token_lengths

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, source string, text string, size string"


def highest_quotients(votes, seats):
    quotas = dict.fromkeys(votes, 0)
    for _ in range(seats if sum(votes.values()) else 0):
        best = max(votes, key=lambda p: (votes[p] / (2 * quotas[p] + 1), -p))
        quotas[best] += 1
    return quotas


def test_apportionment_gives_seats_by_highest_quotients(spark, rng):
    cases = [([rng.choice([0, 1, 7, 50, 1000, 90000]) for _ in range(rng.randint(1, 30))], rng.choice([0, 1, 5, 40, 999])) for _ in range(25)]
    rows = [(g, p, float(v), seats) for g, (votes, seats) in enumerate(cases) for p, v in enumerate(votes)]
    found = mixing.apportion(spark.createDataFrame(rows, "g int, p int, v double, seats long"), ["g"], "p", "v", "seats")
    quotas = defaultdict(dict)
    for r in found.collect():
        quotas[r.g][r.p] = r.quota
    for g, (votes, seats) in enumerate(cases):
        assert quotas[g] == highest_quotients(dict(enumerate(votes)), seats)


def shared_by_weight(sizes, weights):
    """Share everything, cut what is too much, share the rest again."""
    total, target, full = sum(sizes.values()), dict.fromkeys(sizes, 0.0), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        more = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not more:
            return target
        full |= more


def test_mix_takes_what_the_targets_say(spark, prose, rng):
    rows = []
    for i, source in enumerate(["a"] * 300 + ["b"] * 40 + ["c"] * 3 + [None] * 60 + ["é"] * 80):
        rows.append((i, source, rng.choice([prose(rng.randint(1, 300)), "", None, prose(20) + "\n" * 5]), "x"))
    rows += [rows[3], rows[3], (None, "b", prose(50), None), (7, "empty", "", None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix(docs, jobs.weights_in_turn(docs), shard_words=5000)
    found = [r.asDict() for r in mixed.collect()]
    assert len(found) == len(rows)
    sizes = Counter()
    for _, source, text, _ in rows:
        sizes[source] += len(WORD.findall(text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s))
    target = shared_by_weight(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    taken = Counter()
    for r in found:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == r["repeats"] * r["size"] + r["extra"]
        taken[r["source"]] += r["taken"]
    for source in sizes:
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 64
    key = lambda r: tuple(str(r[c]) for c in sorted(r))
    assert sorted(map(key, found)) == sorted(map(key, (r.asDict() for r in mixing.mix(docs, jobs.weights_in_turn(docs), shard_words=5000).collect())))
    words = Counter()
    for r in mixing.mixed_documents(mixed).collect():
        words[r.source] += len(WORD.findall(r.text))
    assert words == +taken


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    assert mixing.mix(docs, jobs.weights_in_turn(docs)).count() == 0


def test_shards_have_equal_bytes_and_gapless_places(spark, prose, rng, scratch):
    rows = [(i, "s", prose(rng.randint(1, 400)), None) for i in range(800)] + [(None, None, None, None), (5, None, "", None)] + [(9, "s", "é\n", "x")] * 3
    docs = spark.createDataFrame(rows, DOCS)
    sharded = sharding.numbered(sharding.shard_documents(docs, scratch + "/map", 8)).collect()
    assert len(sharded) == len(rows)
    load, places = Counter(), defaultdict(list)
    for r in sharded:
        assert r.size == len((r.text or "").encode()) + 1
        load[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values()) / 8
    assert all(sorted(own) == list(range(len(own))) for own in places.values())
    # one more shard takes its part and the next version keeps the other slots
    grown = sharding.shard_documents(docs, scratch + "/map", 9, version=2)
    before, after = (sharding.load_map(spark, scratch + "/map", v) for v in (1, 2))
    assert {after[s] for s in before if after[s] != before[s]} <= set(range(9))
    moved = grown.groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(moved) == 9 and max(r.n for r in moved) - min(r.n for r in moved) < 0.02 * sum(r.n for r in moved) / 9
    assert sum(after[s] != before[s] for s in before) < 0.25 * len(before)


def test_shards_of_nothing(spark, scratch):
    assert sharding.shard_documents(spark.createDataFrame([], DOCS), scratch + "/map", 3).count() == 0


def measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered))


def test_measures_and_verdicts(spark, prose, rng):
    texts = [None, "", " \n\t", "a b c d e", "a b c d e f", "a " * 400, "x\n\nx\nx \n", "é# ñ* \U0001F600|\n" * 4, prose(5000)]
    for _ in range(40):
        parts = [prose(rng.randint(1, 12)) for _ in range(6)]
        texts.append(rng.choice(["\n", " ", "\x0b"]).join(rng.choice(parts) for _ in range(rng.randint(1, 30))))
    docs = spark.createDataFrame([(i, None, t, None) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r for r in quality.judge(quality.measured(docs)).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        n, _, _, _, repeated = expected = measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        if n < 10 or 100 * repeated > 20 * n:
            assert r.failed_rule
    assert found[8].failed_rule is None
    assert quality.judge(docs.limit(0)).count() == 0


def test_rules_are_ordered_by_what_they_reject_for_their_cost(spark, prose):
    docs = spark.createDataFrame([(prose(300),) for _ in range(400)] + [("short",)] * 200, "text string")
    slow = quality.Rule("slow", lambda text: quality.let(F.transform(F.sequence(F.lit(1), F.lit(400)), lambda i: F.sha2(F.concat(text, i.cast("string")), 512)), F.size) < 0)
    order = [[r.name for r in quality.order_rules(docs, (slow, quality.FEW_WORDS, quality.REPETITIVE))] for _ in range(2)]
    assert order == [["few_words", "repetitive", "slow"]] * 2


def test_token_limits(spark, prose, scratch):
    # a vocabulary made up for the test: the 256 bytes and one pair
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    with open(scratch + "/ranks", "w") as f:
        f.writelines(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens))
    texts = [None, "", "ab", "abab", "xyz", "é", "xyz", "ab" * 5000]
    docs = spark.createDataFrame([(i, None, t, None) for i, t in enumerate(texts)], DOCS)
    counted = token_lengths.with_token_counts(docs, scratch + "/ranks")
    lengths = [r.n_tokens for r in counted.orderBy("doc_id").collect()]
    assert lengths == [0, 0, 1, 2, 3, 2, 3, 5000]
    table = token_lengths.limit_table(token_lengths.length_histogram(counted)).collect()
    assert sorted(r.n_tokens for r in table) == sorted(set(lengths))
    for r in table:
        over = [n for n in lengths if n > r.n_tokens]
        assert (r.docs_over, r.tokens_over, r.docs_within) == (len(over), sum(over), len(lengths) - len(over))
        assert (r.tokens_kept, r.tokens_total) == (sum(min(n, r.n_tokens) for n in lengths), sum(lengths))
        assert r.quantile == pytest.approx(r.docs_within / len(lengths))
    assert token_lengths.limit_table(token_lengths.length_histogram(counted.limit(0))).count() == 0
