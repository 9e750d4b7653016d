"""Which tokens of two tokenizers stand for the same text.

One tokenizer is byte-level and read by the ``tokenizers`` library, the other is
a ``sentencepiece`` model. Each gives its tokens' places in the text. These are
coarse where a character takes several bytes or falls back to byte tokens, so
there the places follow from the tokens' own bytes. Neither tokenizer joins
text across a space between two words; texts are taken apart there, and each
distinct piece is aligned once, as long as it is remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.bpe import LONGEST, REMEMBERED
from salesmart.session import materialize

#: A space between words that ends one piece and starts the next.
CUT = re.compile(r"(?<=[!-~\w]) (?=[!-~\w])")
#: A piece that may stand beside others in one text, as a text would be cut at both its ends.
PLAIN = re.compile(r"[!-~\w](?:[^▁]*[!-~\w])?")
#: Pieces that are aligned in one text, and letters of texts whose pieces are looked up at once.
TOGETHER, PART = 2000, 1 << 20
#: So many pairs of tokens, the most frequent ones, are sent to every task.
FREQUENT = 100_000
ALIGNED = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,groups:string,pairs:array<bigint>,times:array<bigint>>"


class Piece(NamedTuple):
    """How the tokens of a piece of text correspond."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: bytes


def _byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for:
    printable Latin-1 characters for themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_ends(low: list[int], high: list[int], sizes: list[int]) -> np.ndarray:
    """Where tokens end in the bytes of a text. A span that is as long as its
    token's bytes is taken as it is; the others belong to parts of characters,
    or to a space that was added, and end where their bytes do."""
    low, high, sizes = np.array(low), np.array(high), np.array(sizes)
    return np.where(high - low == sizes, high, np.cumsum(sizes))


def parts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Whole texts in lists of about ``PART`` letters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= PART:
            yield part
            part, size = [], 0
    if part:
        yield part


class Aligner:
    """Aligns a byte-level tokenizer (A) with a sentencepiece model (B)."""

    def __init__(self, byte_level: bytes, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        value = _byte_values()
        self.bytes_a = {i: bytes(map(value.get, t)) if all(c in value for c in t) else t.encode() for t, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.apart = not any(re.search("[^▁]▁", p) for p in pieces)
        self.known: dict[str, Piece | None] = {}
        self.before: dict[str, Piece | None] = {}

    def align_pieces(self, pieces: list[str]) -> list[Piece | None]:
        """Align the tokens of a space and each piece; None where their bytes
        differ from it. Several pieces must match ``PLAIN``."""
        text = " ".join(pieces)
        data = f" {text}".encode()
        found, parts = self.a.encode(f" {text}", add_special_tokens=False), self.b.encode(text, return_type="proto").pieces
        ids_a, ids_b = found.ids, [p.id for p in parts]
        bytes_a, bytes_b = list(map(self.bytes_a.__getitem__, ids_a)), list(map(self.bytes_b.__getitem__, ids_b))
        if b"".join(bytes_a) != data or b"".join(bytes_b) != data:
            half = len(pieces) // 2
            return self.align_pieces(pieces[:half]) + self.align_pieces(pieces[half:]) if half else [None]
        low, high = np.array(found.offsets).T
        if len(data) > len(text) + 1:  # from characters to bytes
            starts = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            low, high = (np.append(starts, len(data))[x] for x in (low, high))
        ends_a = byte_ends(low, high, list(map(len, bytes_a)))
        ends_b = byte_ends([p.begin + 1 for p in parts], [p.end + 1 for p in parts], list(map(len, bytes_b)))
        ends = np.union1d(ends_a, ends_b)  # between two of them lies the overlap of one pair of tokens
        a, b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        pairs = (np.array(ids_a)[a] << 32 | np.array(ids_b)[b]).tobytes()
        both = (ends_a[a] == ends) & (ends_b[b] == ends)
        to_a, to_b = (a[both] + 1).tolist(), (b[both] + 1).tolist()
        names_a, names_b = list(map(str, ids_a)), list(map(str, ids_b))
        groups = [
            f"{names_a[i]}|{names_b[j]}" if x - i == y - j == 1 else f"{','.join(names_a[i:x])}|{','.join(names_b[j:y])}"
            for i, x, j, y in zip([0, *to_a], to_a, [0, *to_b], to_b)]
        stops = np.cumsum([len(p.encode()) + 1 for p in pieces])
        pair, group = (np.searchsorted(e, stops, "right").tolist() for e in (ends, ends[both]))
        aligned, p, g = [], 0, 0
        for q, h in zip(pair, group):
            first_a, first_b = (to_a[g - 1], to_b[g - 1]) if g else (0, 0)
            aligned.append(Piece(to_a[h - 1] - first_a, to_b[h - 1] - first_b, h - g, ";".join(groups[g:h]), pairs[8 * p : 8 * q]))
            p, g = q, h
        return aligned

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, np.ndarray, np.ndarray]]:
        """(n_a, n_b, n_groups, groups, pairs, times) of each whole text."""
        for part in parts(texts):
            cut = [(CUT.split(t) if self.apart else [t]) if t else [] for t in part]
            if len(self.known) > REMEMBERED // 2:  # pieces that don't come again before the next such time are forgotten
                self.before, self.known = self.known, {}
            new = [p for p in dict.fromkeys(chain.from_iterable(cut)) if p not in self.known]
            self.known.update((p, self.before[p]) for p in new if p in self.before)
            new = [p for p in new if p not in self.known]
            plain = [p for p in new if len(p) <= LONGEST and PLAIN.fullmatch(p)] if self.apart else []
            for i in range(0, len(plain), TOGETHER):
                self.known.update(zip(plain[i : i + TOGETHER], self.align_pieces(plain[i : i + TOGETHER])))
            self.known.update((p, self.align_pieces([p])[0]) for p in new if p not in self.known)
            for pieces in cut:
                yield self.joined([self.known[p] for p in pieces])
            for p in new:
                if len(p) > LONGEST:
                    del self.known[p]

    @staticmethod
    def joined(pieces: list[Piece | None]) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        if not pieces or None in pieces:
            return 0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int64)
        n_a, n_b, n_groups, groups, pairs = zip(*pieces)
        pairs, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
        return sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), pairs, times


@lru_cache(1)
def aligner_of(byte_level: bytes, piece_model: bytes) -> Aligner:
    """The aligner of two tokenizer files; a Python worker keeps it, and the
    pieces that it remembers, from one task to the next."""
    return Aligner(byte_level, piece_model)


def with_alignment(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Add ``aligned`` to documents with ``text``: how the tokens of a space and
    the text under a byte-level tokenizer (A) correspond to those under a
    sentencepiece model (B), which adds the space itself.

    - ``n_a``, ``n_b``, ``n_groups``: tokens of each, and groups of them between
      the places where tokens of both end
    - ``groups``: the ids of each group, as ``a1,a2|b1;a3|b2,b3``
    - ``pairs``, ``times``: each pair of ids whose tokens overlap (A's id in the
      upper 32 bits), and how often it does

    A null or empty text, and one whose tokens don't give it back byte by byte,
    has no tokens. An input column named ``aligned`` is replaced. Both files
    (two megabytes) are read here and sent along with the tasks.
    """
    files = []
    for path in (byte_level_file, piece_file):
        with open(path, "rb") as f:
            files.append(f.read())

    @F.arrow_udf(ALIGNED)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = aligner_of(*files)
        # the groups of a text take more room than the text, so they are handed on part by part
        for texts in chain.from_iterable(parts(t.as_py() or "" for t in batch) for batch in batches):
            n_a, n_b, n_groups, groups, pairs, times = zip(*aligner.align(texts))
            bounds = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(c), pa.int64())) for c in (pairs, times)]
            counts = [pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)]
            yield pa.StructArray.from_arrays([*counts, pa.array(groups, pa.string()), *lists], ["n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    return docs.withColumn("aligned", align("text"))


def pair_table(aligned: DataFrame) -> DataFrame:
    """How many rows hold each pair of ids linked: ``pair``, ``count`` and
    ``best``, whether no other pair with the same A id has a higher count."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.withColumn("best", F.col("count") == highest)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Hold each document's links against those of all documents. Takes rows
    with ``pairs`` and ``times`` and adds ``n_links``, ``n_best`` (links whose
    pair is the most frequent one of its A id, ties included) and ``count_sum``
    (over the links, how many rows hold their pair).

    Repeated rows count as often as they are there; rows without pairs get
    zeros. The most frequent pairs, which make up most links, are looked up
    where the rows are; only the others are shuffled.
    """
    rows = materialize(aligned.drop("n_links", "n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()), "aligned")
    table = materialize(pair_table(rows), "token-pairs")
    links = rows.select("_row", F.explode(F.arrays_zip("pairs", "times")).alias("_l")).select("_row", F.col("_l.pairs").alias("pair"), F.col("_l.times").alias("n"))
    frequent = materialize(table.orderBy(F.desc("count"), "pair").limit(FREQUENT), "frequent-pairs")
    near = links.join(F.broadcast(frequent), "pair")
    far = links.join(F.broadcast(frequent.select("pair")), "pair", "left_anti").join(table, "pair")
    sums = near.unionByName(far).groupBy("_row").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return rows.join(sums, "_row", "left").na.fill(0, ["n_links", "n_best", "count_sum"]).drop("_row")
