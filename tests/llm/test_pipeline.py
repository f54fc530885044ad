"""The whole pipeline on a given table, and the order of the mix."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_positions_follow_the_written_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.jobs, "encoding_digests", lambda docs, *others, keep_ids: docs.select("doc_id", *others))
    # Later files are larger, so they are read first.
    docs = spark.range(0, 4000, 1, 4).select(
        F.col("id").alias("doc_id"), F.expr("repeat(sha2(string(id), 256), int(1 + id div 1000 * 5))").alias("text")
    )
    docs.write.option("maxRecordsPerFile", 300).parquet(f"{scratch}/mix")
    got = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mix"), scratch).collect()
    assert [r.doc_id for r in got] != list(range(4000))
    assert [r.doc_id for r in sorted(got, key=lambda r: r.position)] == list(range(4000))


def test_all_stages_and_clashing_columns(spark, sf001, scratch):
    """Columns that are called like working columns change nothing and are kept up to the last stage."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    clashing = {c: F.lit(c) for c in ("label", "score", "_score", "slot", "_slot", "_source", "_place", "_bucket", "id", "row", "n")}
    kept = {}
    for name, table in (("plain", docs), ("clashing", docs.withColumns(clashing))):
        for step, stage in corpus_pipeline.STAGES[:4]:
            table = stage(spark, table, sf001)
            if name == "clashing":
                assert set(table.columns) == {*docs.columns, *clashing}, step
            table.write.parquet(f"{scratch}/{name}-{step}")
            table = spark.read.parquet(f"{scratch}/{name}-{step}")
        kept[name] = {r.doc_id for r in table.select("doc_id").collect()}
    assert kept["plain"] == kept["clashing"]
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    clean = [i for i, r in labels.items() if r.quality == 1 and r.toxic == 0]
    assert 400 < len(kept["plain"]) < docs.count()
    assert not [i for i in kept["plain"] if i in labels and labels[i].quality == 0 and labels[i].toxic == 1]
    assert sum(i in kept["plain"] for i in clean) > 0.8 * len(clean)

    encoded = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in encoded.collect()} == kept["plain"]
