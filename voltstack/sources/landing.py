"""The landing folder ("stage") where raw extract files arrive.

A landing folder is represented as a DataFrame with one row per file:
``file_path`` (relative to the folder), ``file_size`` (bytes), ``modified_at``
(local wall time) and ``content`` (UTF-8 text). :func:`read_landing` builds it
from a real folder; a catalogued snapshot of a folder has the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAGE_SCHEMA = "file_path string, file_size bigint, modified_at timestamp_ntz, content string"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` (recursively) as one row per file."""
    root = qualified_path(spark, path).rstrip("/") + "/"
    raw = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    rel = F.when(F.col("path").startswith(root), F.substring(F.col("path"), len(root) + 1, 1 << 30)).otherwise(
        F.col("path")
    )
    return raw.select(
        rel.alias("file_path"),
        F.col("length").cast("bigint").alias("file_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with scheme and authority, as Spark reports file paths."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString())


def stage_list(stage: DataFrame) -> DataFrame:
    """One row per file in the folder, any extension, empty files included; no content."""
    return stage.select(
        F.col("file_path").alias("path"),
        F.col("file_size").alias("size"),
        F.col("modified_at"),
    )


def split_documents(stage: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per JSON document of each file.

    Documents are separated by newlines; blank lines (empty or whitespace
    only) are skipped and do not count. ``file_row_number`` is the 1-based position among the documents.
    The split happens inside each row (no shuffle).
    """
    keep = keep or []
    lines = F.split(F.coalesce(F.col("content"), F.lit("")), "\n")
    cleaned = F.transform(lines, lambda x: F.regexp_replace(x, "\r$", ""))
    docs = F.filter(cleaned, lambda x: ~x.rlike(r"^\s*$"))
    exploded = stage.select("file_path", *keep, F.posexplode(docs).alias("__pos", "raw_record"))
    return exploded.select(
        "file_path",
        *keep,
        (F.col("__pos") + 1).cast("bigint").alias("file_row_number"),
        "raw_record",
    )


def stage_preview(stage: DataFrame, file_path: str, n: int = 5) -> DataFrame:
    """The first ``n`` documents of one file, without loading anything."""
    docs = split_documents(stage.where(F.col("file_path") == F.lit(file_path)))
    return docs.where(F.col("file_row_number") <= n).select("file_row_number", "raw_record")
