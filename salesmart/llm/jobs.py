"""The corpus operators over whole tables. Each job takes a session and the
folder that holds the tables as Parquet, and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm import (
    alignment, bpe, collocations, decontamination, main_text, mixing, near_duplicates, passages, personal_data, quality, sharding, token_lengths, warc)
from salesmart.session import materialize, scratch_dir

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def weights_in_turn(docs: DataFrame) -> DataFrame:
    """Sources in order, the null source last, with weights 1, 2, 3, 1, 2, 3 and so on."""
    place = F.row_number().over(Window.partitionBy().orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix by target weights takes of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, weights_in_turn(docs)).select("doc_id", "size", "source_size", "target", "taken", "source", "repeats", "extra")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it is in."""
    docs = near_duplicates.with_fingerprints(_table(spark, data_dir, "documents"), shingle=3)
    return near_duplicates.group_near_duplicates(docs.select("doc_id", "simhash"), distance=2).select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return passages.shared_passages(_table(spark, data_dir, "documents"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document and its place in it; shards have nearly equal bytes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    sharded = sharding.shard_documents(docs, scratch_dir(spark, "shard-map"), SHARDS).drop("text")
    return sharding.numbered(sharded).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data each document holds, and where."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = [kind.name for kind in personal_data.BASE]
    count = lambda name: F.size(F.filter("spans", lambda s: s.kind == name)).cast("bigint")
    return found.select(
        "doc_id", *(count(name).alias(f"n_{name}") for name in base),
        F.sha2(personal_data.listed(F.filter("spans", lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page as read back from the archives that it was written to."""
    folder = scratch_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    page = lambda urn: F.regexp_extract(urn, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")
    return warc.read_archives(spark, folder).where("kind = 'record'").select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each page."""
    return main_text.extract_main_text(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measures of each document and whether it is kept."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    failed = F.col("n_words") < 10
    failed = failed | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    more = quality.failed_rule(F.col("text"), quality.order_rules(docs, quality.MORE_RULES))
    return quality.measured(docs).withColumn("base_failed", failed).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.when(F.col("base_failed"), False).otherwise(more.isNull()).alias("kept"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents hold, with the place of each."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def context_limits(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents and tokens within and beyond every context limit."""
    vocabulary = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    counted = token_lengths.with_token_counts(_table(spark, data_dir, "documents").select("text"), vocabulary)
    return token_lengths.limit_table(materialize(token_lengths.length_histogram(counted), "token-lengths"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, data_dir, "documents").select("lang", "text"))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the text that they decode to."""
    coded = bpe.with_round_trip(_table(spark, data_dir, "documents").select("doc_id", "text"), _tokenizer("word_bpe_49k.json", tokenizer_dir))
    return coded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how
    usual their links are among all documents."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    docs = alignment.with_alignment(docs, _tokenizer("byte_bpe_50k.json", tokenizer_dir), _tokenizer("piece_bpe_32k.model", tokenizer_dir))
    digest = F.when(F.col("aligned.groups") == "", "").otherwise(F.sha2("aligned.groups", 256)).alias("groups_sha256")
    rows = docs.select("doc_id", "aligned.n_a", "aligned.n_b", "aligned.n_groups", digest, "aligned.pairs", "aligned.times")
    return alignment.with_link_counts(rows).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
