"""From raw documents to a training mix in token ids.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns what
the next one gets; all but the last return the columns of ``documents``. ``run`` applies them
to the whole table and writes every step's result to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.llm import bpe, jobs, mixing, quality, simhash, toxicity
from voltstack.llm.columns import free_name
from voltstack.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = free_name("score", docs.columns)
    return quality.train(docs, labels).score(docs, score).where(F.col(score) >= jobs.GOOD_FROM).drop(score)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that are likely toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = free_name("score", docs.columns)
    return toxicity.train(docs, labels).score(docs, name=score).where(F.col(score) < jobs.TOXIC_FROM).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: 4-word shingles, at most 4 differing bits."""
    return simhash.keep_first(docs, shingle_words=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the documents into the order of the mix; the rows are written in that order."""
    slot = free_name("slot", docs.columns)
    return mixing.mix(docs, mixing.tempered_weights(docs), slot=slot).drop(slot)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them.

    ``docs`` is read from the files of the mix. Readers take files in any order, so each row
    gets its ``position``: it grows in the order in which the rows were written, with gaps.
    """
    # Written files are named part-<task>-<id>-c<file of the task>.
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    file = F.coalesce(F.expr(r"try_cast(regexp_extract(_metadata.file_name, '-c([0-9]+)[.]', 1) AS long)"), F.lit(0))
    position = F.shiftleft(task, 40) + F.shiftleft(file, 28) + F.col("_metadata.row_index")
    return jobs.encoding_digests(docs.withColumn("position", position), "position", keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``tables_dir``."""
    tables_dir = tables_dir.rstrip("/")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
