"""The pipeline on documents that the test makes up, stage by stage."""

from pyspark.sql import Row

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages(spark, prose, scratch):
    item = prose(40)
    texts = [prose(120) for _ in range(30)]
    texts += [texts[0], texts[0].upper(), f"{prose(30)} {item} {prose(30)}", None, "", "too short", "again and again and so on " * 30]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)] + [(None, prose(50), None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([Row(item_id=1, text=item)]).write.parquet(f"{scratch}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, scratch)
        assert set(docs.columns) <= set(found.columns) and (name == "sharding" or found.columns == docs.columns)
        found.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append(sorted((r.doc_id for r in docs.collect()), key=str))
    order = lambda ids: sorted(ids, key=str)
    assert kept[0] == order([*range(33), None])
    assert kept[1] == order([*range(30), 32, None])
    assert kept[2] == order([*range(30), None])
    assert set(kept[3]) <= set(kept[2]) and kept[4] == kept[3]
    assert {r.shard for r in docs.collect()} <= set(range(8))


def test_stages_on_an_empty_table(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.count() == 0
