"""Loading landed JSON files into the bronze table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.operators.joins import bounded_broadcast
from voltstack.sources.landing import split_documents

# Largest number of new paths that is broadcast to the landed files.
BROADCAST_PATHS = 500_000

BRONZE_SCHEMA = (
    "raw_record string, file_name string, file_row_number bigint, ingested_at timestamp_ntz, batch_id string"
)


def json_files(stage: DataFrame, suffix: str = ".json") -> DataFrame:
    """Files whose path ends in ``suffix`` (case-sensitive)."""
    return stage.where(F.col("file_path").endswith(suffix))


def parsed_document(spark: SparkSession) -> Column:
    """``raw_record`` as the only member, ``d``, of an object; NULL where it isn't one valid JSON document.

    The parser stops at the end of the first value and so overlooks what follows it; a
    document is one value if it parses inside a list and inside an object. Repeated keys
    are valid JSON, which the session has to be told.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.col("raw_record")
    inside = [F.concat(F.lit("["), doc, F.lit("]")), F.concat(F.lit('{"d":'), doc, F.lit("}"))]
    return F.when(F.try_parse_json(inside[0]).isNotNull(), F.try_parse_json(inside[1]))


def is_document(spark: SparkSession) -> Column:
    """Whether ``raw_record`` is one valid JSON document."""
    return parsed_document(spark).isNotNull()


def checked_document(spark: SparkSession) -> Column:
    """The column ``raw_record``, failing the job where it is not one valid JSON document."""
    broken = F.raise_error(F.concat(F.lit("malformed JSON document in "), F.col("file_path")))
    return F.when(is_document(spark), F.col("raw_record")).otherwise(broken)


def new_documents(stage: DataFrame, bronze: DataFrame, batch_id: str, as_of, check: bool = True) -> DataFrame:
    """Bronze rows for every ``.json`` file not yet in bronze, one per JSON document.

    A file counts as loaded when any bronze row carries its path, so a loaded
    path that is re-delivered with new content is skipped. Documents that are
    not valid JSON make the job fail (``raise_error``), so a write of this frame
    commits nothing in that case; without ``check`` they are returned like any other.
    """
    if batch_id is None:
        raise ValueError("batch_id must not be NULL")
    loaded = bronze.select(F.col("file_name").alias("file_path")).distinct()
    # The new paths are found first; only then are texts read, and they stay where they are if the paths are few.
    new_paths = json_files(stage).select("file_path").join(loaded, on="file_path", how="left_anti").distinct()
    docs = split_documents(stage.join(bounded_broadcast(new_paths, BROADCAST_PATHS), on="file_path", how="left_semi"))
    return docs.select(
        (checked_document(stage.sparkSession) if check else F.col("raw_record")).alias("raw_record"),
        F.col("file_path").alias("file_name"),
        "file_row_number",
        F.lit(as_of).cast("timestamp_ntz").alias("ingested_at"),
        F.lit(batch_id).alias("batch_id"),
    )
