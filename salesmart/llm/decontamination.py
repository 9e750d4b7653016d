"""Find benchmark items in documents, also slightly changed ones.

For each item, windows of its own size slide over a document. A window's SimHash
is looked up in blocks of bits: within ``RADIUS`` differing bits, one of the
blocks differs in few, and all items close in a block are candidates. The exact
weighted similarity of word shingles then decides.

A similar window shares most of its shingles with the item, so only windows
that have enough shingles of any benchmark item are hashed; this leaves out none
that could pass.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.hashes import WordHasher, bit_counts, shingle_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Differing bits of 64 up to which a window is compared; at the least similarity about ten differ.
RADIUS = 24
BLOCKS = 8
#: Items that are sent to the tasks at once; more items take more passes over the documents.
ITEMS_AT_ONCE = 20_000
#: ASCII punctuation, which makes no difference between words.
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
LEAK = "struct<item_id:bigint,first_word:bigint,n_words:bigint,similarity:double>"


def plain(text: bytes) -> bytes:
    return text.lower().translate(None, PUNCTUATION)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Shared over all shingles, each counted as often as it occurs."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def _fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    return np.packbits(2 * sums > size, axis=1, bitorder="little").view(np.uint64).ravel()


class Index:
    """Benchmark items by size and fingerprint. An item of fewer than
    ``SHINGLE`` words is one shingle of all its words; one without words is
    never found."""

    def __init__(self, items: list[tuple[int, bytes]]):
        self.words = WordHasher()
        by_size: dict[tuple[int, int], list] = {}
        sizes_with: dict[int, dict[int, set[int]]] = {}
        for item_id, text in items:
            words = self.words(plain(text))
            if len(words):
                k = min(SHINGLE, len(words))
                hashes = shingle_hashes(words, k)
                by_size.setdefault((k, len(hashes)), []).append((item_id, hashes))
                for h in hashes.tolist():
                    sizes_with.setdefault(k, {}).setdefault(h, set()).add(len(hashes))
        self.known = {k: np.array(sorted(own), np.uint64) for k, own in sizes_with.items()}
        self.sizes_with, self.items = sizes_with, {}
        popcount = np.array([x.bit_count() for x in range(256)], np.uint8)
        for key, own in by_size.items():
            prints = np.array([_fingerprints(bit_counts(h)[None], len(h))[0] for _, h in own], np.uint64)
            near = popcount[np.arange(256)[:, None, None] ^ prints.view(np.uint8).reshape(1, -1, BLOCKS)] <= RADIUS // BLOCKS
            self.items[key] = prints, near, [(i, Counter(h.tolist())) for i, h in own]

    def leaks(self, text: bytes) -> list[dict]:
        """The best window of each item that the text holds."""
        words, best = self.words(plain(text)), {}
        for k, known in self.known.items():
            hashes = shingle_hashes(words, k)
            hit = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            if not hit.any():
                continue
            hits = np.concatenate(([0], np.cumsum(hit)))
            for size in set().union(*(self.sizes_with[k][h] for h in set(hashes[hit].tolist()))):
                if size > len(hashes):
                    continue
                # of two windows of n shingles, a similarity s leaves 2ns / (1 + s) shared
                enough = math.ceil(2 * size * SIMILARITY / (1 + SIMILARITY) - 1e-9)
                starts = np.flatnonzero(hits[size:] - hits[:-size] >= enough)
                for start, item_id, similarity in self._verified(hashes, size, starts, self.items[k, size]):
                    if similarity > best.get(item_id, (0, 0))[0]:
                        best[item_id] = similarity, start, size + k - 1
        return [
            {"item_id": i, "first_word": int(start), "n_words": n, "similarity": s} for i, (s, start, n) in sorted(best.items())]

    @staticmethod
    def _verified(hashes: np.ndarray, size: int, starts: np.ndarray, entry) -> Iterator[tuple[int, int, float]]:
        prints, near, items = entry
        for run in np.split(starts, np.flatnonzero(np.diff(starts) > size) + 1) if len(starts) else ():
            for first in range(0, len(run), 4096):  # a long run takes bounded memory
                part = run[first : first + 4096]
                bits = np.unpackbits(hashes[part[0] : part[-1] + size].view(np.uint8), bitorder="little").reshape(-1, 64)
                sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)))
                windows = _fingerprints(sums[part - part[0] + size] - sums[part - part[0]], size)
                for start, window in zip(part.tolist(), windows):
                    octets = window[None].view(np.uint8)
                    candidates = np.flatnonzero(near[octets, :, np.arange(BLOCKS)].any(axis=0))
                    close = candidates[np.bitwise_count(prints[candidates] ^ window) <= RADIUS]
                    if len(close):
                        own = Counter(hashes[start : start + size].tolist())
                        for c in close:
                            if (similarity := weighted_similarity(own, items[c][1])) >= SIMILARITY:
                                yield start, items[c][0], similarity


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks`` to (text, ...): for each item of (item_id, text) that a
    whole text holds with a similarity of ``SIMILARITY`` or more, its most
    similar window (item_id, first_word, n_words, similarity). Words are
    counted without ASCII punctuation and letter case.

    Null and empty texts hold nothing. Items that are null, empty or have no
    item_id are never found. Documents keep their rows, repeated ones too. An
    input column named ``leaks`` is replaced.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    parts = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    found = docs.withColumn("leaks", F.array().cast(f"array<{LEAK}>"))
    for part in range(parts):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = found.withColumn("leaks", F.concat("leaks", _search([(r.item_id, bytes(r.text)) for r in block])(F.col("text").cast("binary"))))
    return found


def _search(items: list[tuple[int, bytes]]):
    kind = pa.list_(pa.struct([
        ("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))

    @F.arrow_udf(f"array<{LEAK}>")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = Index(items)
        for texts in batches:
            yield pa.array([index.leaks(t.as_py() or b"") for t in texts], kind)

    return leaks.asNondeterministic()  # or Spark would search again for each use of the result
