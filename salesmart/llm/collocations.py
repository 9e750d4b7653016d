"""Phrases whose words stand together more often than their parts explain.

The texts are kept as runs of numbers in chunks of bounded size, and every word
and phrase is named by a 64-bit hash, so that no names have to be handed out.
Two neighbouring pairs share a word, so the step that counts pairs of words also
counts phrases of three words, then of four and more.

A task counts the pairs of its chunks: a full tile of the plane of numbers by
direct addresses, the sparse ones as sorted pairs. The counts are added up by
ranges of hashes, each small enough for one task, and every chunk gets back one
mark for each of its pairs: whether it is frequent. One chunk of those that have
a frequent pair also tells what it is made of.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.hashes import mixed
from salesmart.session import materialize

#: Words in a chunk, unless one document has more.
CHUNK = 1 << 20
#: Words of all texts for each range of hashes, whose counts are added up by one task.
RANGE = 1 << 21
#: Ids on a side of a tile, and the part of its places that pairs must reach to count it by direct addresses.
TILE, FULL = 512, 1 / 16
#: Punctuation and line ends, which no phrase crosses, and the tab, which is a space.
ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")


def word_chunks(docs: DataFrame) -> DataFrame:
    """Documents (lang, text) as chunks: ``ids``, the words as numbers within
    the chunk with 0 between pieces, ``hashes``, that of each number from 1 on, and
    ``words``, the lang, text and count of each."""
    unit = pa.struct([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = count(TaskContext.get().partitionId() << 33)

        def chunk() -> pa.RecordBatch:
            numbers = np.frombuffer(ids, np.int32)
            langs = [lang for lang, found in words.items() for _ in found]
            order = np.argsort(np.array([i for found in words.values() for i in found.values()], np.int64))
            hashes = np.array([h for lang, found in words.items() for h in word_hashes(lang, found)], np.uint64)[order]
            columns = [pa.array(langs, pa.string()), pa.array([w.decode() for found in words.values() for w in found], pa.string())]
            columns = [c.take(pa.array(order)) for c in columns] + [pa.array(np.bincount(numbers, minlength=len(langs) + 1)[1:], pa.int64())]
            return _row(next(place), numbers, hashes, "words", pa.StructArray.from_arrays(columns, fields=list(unit)))

        def fresh():
            numbers = count(1)
            return array("i"), defaultdict(lambda: defaultdict(numbers.__next__))

        ids, words = fresh()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                number = words[lang].__getitem__
                for piece in (text.as_py() or b"").lower().translate(ENDS).split(b"\n"):
                    if piece:
                        ids.extend(map(number, piece.split()))
                        ids.append(0)
                if len(ids) >= CHUNK:
                    yield chunk()
                    ids, words = fresh()
        if ids:
            yield chunk()

    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    return docs.mapInArrow(chunks, "chunk bigint, ids binary, hashes binary, words array<struct<lang:string,word:string,n:bigint>>")


def word_hashes(lang: str, words: Iterable[bytes]) -> Iterator[int]:
    """The hashes that ``xxhash64(lang, word)`` gives in Spark."""
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)
    return (xxhash.xxh64_intdigest(word, seed) for word in words)


def _row(chunk: int, ids: np.ndarray, hashes: np.ndarray, name: str, units: pa.StructArray) -> pa.RecordBatch:
    units = pa.ListArray.from_arrays(pa.array([0, len(units)], pa.int32()), units)
    packed = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()  # the high bytes, mostly 0, apart from the low ones
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk], pa.int64()), pa.array([packed], pa.binary()), pa.array([hashes.tobytes()], pa.binary()), units], ["chunk", "ids", "hashes", name])


def count_pairs(left: np.ndarray, right: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count pairs of ids below ``size``. Returns the first and second id and
    the count of each distinct pair, and for each given pair its place there."""
    side = size // TILE + 1
    tile = left // TILE * side + right // TILE
    held = np.bincount(tile, minlength=side * side)
    pairs, counts, place, known = [], [], np.empty(len(left), np.int64), 0
    code = left * size + right
    rest = np.ones(len(left), bool)
    for full in np.flatnonzero(held >= FULL * TILE * TILE):
        inside = np.flatnonzero(tile == full)
        address = left[inside] % TILE * TILE + right[inside] % TILE
        cells = np.bincount(address, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        pairs.append((full // side * TILE + used // TILE) * size + full % side * TILE + used % TILE)
        counts.append(cells[used])
        place[inside] = known + (np.cumsum(cells > 0) - 1)[address]
        rest[inside] = False
        known += len(used)
    found, inverse, n = np.unique(code[rest], return_inverse=True, return_counts=True)
    place[rest] = known + inverse
    pairs, counts = np.concatenate([*pairs, found]), np.concatenate([*counts, n])
    return pairs // size, pairs % size, counts, place


class ChunkPairs:
    """The neighbouring pairs of a chunk, in order of their hashes."""

    def __init__(self, ids: bytes, hashes: bytes):
        self.ids = np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)
        units = np.concatenate((np.zeros(1, np.uint64), np.frombuffer(hashes, np.uint64)))
        self.both = np.flatnonzero((self.ids[:-1] > 0) & (self.ids[1:] > 0))
        first, second, n, self.place = count_pairs(self.ids[self.both], self.ids[self.both + 1], len(units))
        first, second = units[first], units[second]
        hashes = mixed(mixed(first, 5) + second, 6)
        self.order = np.argsort(hashes)
        self.first, self.second, self.n, self.hashes = (c[self.order] for c in (first, second, n, hashes))

    def runs(self, kept: np.ndarray) -> np.ndarray:
        """The chunk as numbers of its kept pairs, from 1 on, with one 0 between runs."""
        number = np.empty(len(kept), np.int64)
        number[self.order] = np.cumsum(kept) * kept
        run = np.zeros(len(self.ids), np.int64)
        run[self.both] = number[self.place]
        return run[(run > 0) | (np.concatenate(([0], run[:-1])) > 0)]


def frequent_pairs(chunks: DataFrame, least: int, ranges: int) -> DataFrame:
    """For each chunk and range of hashes: ``marks``, a byte for each of its
    pairs, which is 0 if the pair occurs less than ``least`` times in all chunks, and
    2 in the one chunk that gets its count; ``counts``, these in order."""
    bounds = np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids, hashes in zip(*(batch[c] for c in ("chunk", "ids", "hashes"))):
                pairs = ChunkPairs(ids.as_py(), hashes.as_py())
                ends = [0, *np.searchsorted(pairs.hashes, bounds).tolist(), len(pairs.hashes)]
                parts = [(r, a, b) for r, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([r for r, _, _ in parts], pa.int32()), pa.array([chunk.as_py()] * len(parts), pa.int64()),
                    pa.array([pairs.hashes[a:b].tobytes() for _, a, b in parts], pa.binary()),
                    pa.array([pairs.n[a:b].astype(np.int32).tobytes() for _, a, b in parts], pa.binary())], ["range", "chunk", "hashes", "n"])

    def added(rows: pa.Table) -> pa.Table:
        hashes, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("n", np.int32)))
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.diff(hashes[order], prepend=~hashes[order[:1]]))
        total = np.add.reduceat(n[order], starts, dtype=np.int64)
        frequent = total >= least
        marks = np.empty(len(hashes), np.int8)
        marks[order] = np.repeat(frequent, np.diff(starts, append=len(hashes)))
        told = order[starts[frequent]]
        marks[told] = 2
        counts = total[frequent][np.argsort(told)]
        ends = np.cumsum([0, *(len(h) // 8 for h in rows["hashes"].to_pylist())])
        at = np.searchsorted(np.sort(told), ends)
        cut = lambda values, ends: pa.array([values[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())
        return pa.table({"range": rows["range"], "chunk": rows["chunk"], "marks": cut(marks, ends), "counts": cut(counts, at)})

    parts = chunks.select("chunk", "ids", "hashes").mapInArrow(counted, "range int, chunk bigint, hashes binary, n binary")
    return parts.groupBy("range").applyInArrow(added, "range int, chunk bigint, marks binary, counts binary")


def pair_chunks(chunks: DataFrame, least: int, ranges: int) -> DataFrame:
    """The frequent neighbouring pairs of each chunk, as chunks again. ``pairs``
    holds the hash, the two parts and the count of each pair, in one chunk only."""
    unit = pa.struct([("id", pa.int64()), ("first", pa.int64()), ("second", pa.int64()), ("n", pa.int64())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids, hashes, answers in zip(*(batch[c] for c in ("chunk", "ids", "hashes", "answers"))):
                found = ChunkPairs(ids.as_py(), hashes.as_py())
                marks, counts = (b"".join(answers.values.field(c).to_pylist()) for c in ("marks", "counts"))
                marks = np.frombuffer(marks, np.int8)
                told = marks == 2
                columns = [c[told].view(np.int64) for c in (found.hashes, found.first, found.second)] + [np.frombuffer(counts, np.int64)]
                units = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(unit))
                if marks.any():
                    yield _row(chunk.as_py(), found.runs(marks > 0), found.hashes[marks > 0], "pairs", units)

    answers = frequent_pairs(chunks, least, ranges).groupBy("chunk").agg(F.sort_array(F.collect_list(F.struct("range", "marks", "counts"))).alias("answers"))
    return chunks.select("chunk", "ids", "hashes").join(answers, "chunk").mapInArrow(
        pairs, "chunk bigint, ids binary, hashes binary, pairs array<struct<id:bigint,first:bigint,second:bigint,n:bigint>>")


def phrase_counts(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words of each lang, and for each length up to ``longest``
    the phrases that occur at least ``least`` times: ``id``, ``lang``,
    ``phrase``, ``n``, ``last`` (word), ``starts`` and ``ends`` (how often its
    first and its last 1, 2, ... words occur), ``first`` and ``second`` (the ids of
    the two phrases a word shorter in it)."""
    chunks = materialize(word_chunks(docs), "word-chunks")
    words = materialize(chunks.select(F.explode("words").alias("unit")).groupBy("unit.lang", "unit.word").agg(F.sum("unit.n").alias("n")), "words")
    totals, one = words.groupBy("lang").agg(F.sum("n").alias("total")), F.array("n")
    ranges = (words.agg(F.sum("n")).first()[0] or 0) // RANGE + 1
    levels = [materialize(words.where(F.col("n") >= least).select(
        F.xxhash64("lang", "word").alias("id"), "lang", F.col("word").alias("phrase"), "n", F.col("word").alias("last"), one.alias("starts"), one.alias("ends"),
        F.lit(None).cast("bigint").alias("first"), F.lit(None).cast("bigint").alias("second")), "phrases")]
    for _ in range(1, longest):
        chunks = materialize(pair_chunks(chunks, least, ranges), "pair-chunks")
        a = levels[-1].select(F.col("id").alias("first"), "lang", F.col("phrase").alias("_before"), F.col("starts").alias("_starts"))
        b = levels[-1].select(F.col("id").alias("second"), "last", F.col("ends").alias("_ends"))
        level = chunks.select(F.explode("pairs").alias("pair")).select("pair.*").join(a, "first").join(b, "second").select(
            "id", "lang", F.concat_ws(" ", "_before", "last").alias("phrase"), "n", "last",
            F.array_append("_starts", F.col("n")).alias("starts"), F.array_append("_ends", F.col("n")).alias("ends"), "first", "second")
        levels.append(materialize(level, "phrases"))
    return totals, levels


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each lang of (lang,
    text), by score: lang, rank, phrase, a, l, r, n, score.

    A phrase that occurs ``a`` times, ``least`` or more, is cut in two where its
    parts, which occur ``l`` and ``r`` times, explain it best. Its score is a
    thousand times the ratio of ``a`` to what chance would give them among the
    lang's ``n`` words, rounded down. Phrases that only occur within one and the
    same longer phrase are left out. Of equal scores the more frequent phrase
    comes first, then the first in byte order.

    Letters A-Z count as lower case. A null lang is ``und``; null and empty texts
    have no words; repeated rows count as often as they are there. Other columns
    are ignored.
    """
    totals, levels = phrase_counts(docs, least, longest)
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    found = None
    for length in range(2, longest + 1):
        level = levels[length - 1]
        if length < longest:
            longer = levels[length]
            held = longer.select(F.col("first").alias("id"), "n").union(longer.select("second", "n")).distinct()
            level = level.join(held, ["id", "n"], "left_anti")
        cuts = F.array(*(F.struct(F.lit(k).alias("k"), F.get("starts", F.lit(k - 1)).alias("l"), F.get("ends", F.lit(length - k - 1)).alias("r")) for k in range(1, length)))
        level = level.select("lang", "phrase", F.col("n").alias("a"), F.explode(cuts).alias("_cut")).select("lang", "phrase", "a", "_cut.*")
        found = level if found is None else found.unionByName(level)
    found = found.join(totals, "lang").withColumnRenamed("total", "n")
    found = found.withColumns({"_above": whole("a") * whole("n") * 1000, "_below": whole("l") * whole("r")}).withColumn("score", F.expr("_above div _below"))
    best = F.min(F.struct("score", "k", "l", "r")).alias("_best")
    found = found.groupBy("lang", "phrase", "a", "n").agg(best).select("lang", "phrase", "a", "_best.l", "_best.r", "n", "_best.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # the first of each part of a lang, then of the lang, so that no task sorts a whole lang
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    found = found.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*order))).where(F.col("rank") <= top)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return found.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
