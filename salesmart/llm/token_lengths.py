"""Token counts for every context limit, from one histogram of exact lengths.

Each text is encoded once. Documents are then counted by length, and sums over
the lengths from a limit on say how many documents exceed it, how many tokens
they hold and what is left when they are cut there.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How texts are split before byte pairs are merged, as the vocabulary files expect.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Lengths whose sums are taken in one piece.
SPAN = 4096


def _encoding(vocabulary: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def with_token_counts(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``n_tokens``: the tokens of each whole text under a byte-pair
    vocabulary (lines of base64 token and rank). A null or empty text has 0;
    an input column named ``n_tokens`` is replaced.

    The file (about a megabyte) is read here and sent along with the tasks,
    so executors need no copy of it.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _encoding(vocabulary).encode_ordinary
        for texts in batches:
            yield pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return docs.withColumn("n_tokens", count("text"))


def length_histogram(counted: DataFrame) -> DataFrame:
    """One row for each length that occurs: ``n_tokens``, ``n_docs``."""
    return counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def limit_table(histogram: DataFrame) -> DataFrame:
    """For each length as a context limit, from (n_tokens, n_docs):

    - ``docs_within``, ``quantile``: documents that fit, and their part of all
    - ``docs_over``, ``tokens_over``: longer documents and their tokens
    - ``tokens_kept``: all tokens when longer documents are cut at the limit
    - ``tokens_total``: all tokens

    Between two lengths that occur, the row of the lower one holds for the
    counts. Lengths are summed in spans and then over the spans, so the
    longest text sets no task's size. An empty histogram gives no rows.
    """
    rows = histogram.withColumn("_span", F.floor(F.col("n_tokens") / SPAN)).withColumn("_tokens", F.col("n_tokens") * F.col("n_docs"))
    spans = rows.groupBy("_span").agg(F.sum("n_docs").alias("_docs"), F.sum("_tokens").alias("_sum"))
    above = Window.partitionBy().orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = spans.select(
        "_span", *(F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("_docs", "_sum")),
        F.sum("_docs").over(everything).alias("_all_docs"), F.sum("_sum").over(everything).alias("tokens_total"))
    longer = Window.partitionBy("_span").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    over = lambda c, base: F.coalesce(F.sum(c).over(longer), F.lit(0)) + F.col(base)
    found = rows.join(spans, "_span").withColumns({
        "docs_over": over("n_docs", "_docs_above"), "tokens_over": over("_tokens", "_sum_above")})
    within = F.col("_all_docs") - F.col("docs_over")
    return found.select(
        "n_tokens", "n_docs", within.alias("docs_within"), (within / F.col("_all_docs")).alias("quantile"),
        "docs_over", "tokens_over",
        (F.col("tokens_total") - F.col("tokens_over") + F.col("docs_over") * F.col("n_tokens")).alias("tokens_kept"),
        "tokens_total")
