"""Tables stored in buckets of a key, so that a change writes only the buckets it touches.

A table is a series of write folders. The first holds plain files. The next one holds all rows in one folder for
each bucket, ``bucket_of_<n>=<i>``, and later ones hold only changed buckets, ``changed_of_<n>=<i>``. The
newest folder of a bucket has its current rows, so older files stay as they are for whoever reads them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A bucket is to hold about so many rows; their number is set when a table is first put into buckets.
ROWS_A_BUCKET = 1_000_000
LEAST_BUCKETS = 16


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _names(spark: SparkSession, write: str) -> list[str]:
    fs, folder = _fs(spark, write)
    return [s.getPath().getName() for s in fs.listStatus(folder)]


def current_buckets(spark: SparkSession, writes: list[str]) -> tuple[int, dict[int, str]] | None:
    """How many buckets a table has, and the folder of each one that holds rows; None if it has plain files.

    ``writes`` are the committed write folders, oldest first. A folder without any file changed nothing.
    """
    found: dict[int, str] = {}
    total = 0
    for write in reversed(writes):
        names = _names(spark, write)
        buckets = [n for n in names if "_of_" in n]
        if not buckets and any(n.startswith("part-") for n in names):
            return None
        for name in buckets:
            total, bucket = map(int, name.split("_of_")[1].split("="))
            found.setdefault(bucket, f"{write}/{name}")
        if buckets and (buckets[0].startswith("bucket") or len(found) == total):
            break
    return (total, found) if found else None


def bucket_of(key: str, total: int) -> Column:
    """The bucket that a row with this key belongs to."""
    return F.pmod(F.xxhash64(key), F.lit(total))


def read_buckets(spark: SparkSession, writes: list[str], only: set[int] | None = None) -> DataFrame:
    """The current rows of a table, optionally only those of some buckets."""
    known = current_buckets(spark, writes)
    if known is None:
        return spark.read.parquet(next(w for w in reversed(writes) if any(n.startswith("part-") for n in _names(spark, w))))
    paths = [path for bucket, path in sorted(known[1].items()) if only is None or bucket in only]
    schema = spark.read.parquet(next(iter(known[1].values()))).schema
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merged_buckets(
    spark: SparkSession, writes: list[str], new_rows: DataFrame, key: str, merge: Callable[[DataFrame, DataFrame], DataFrame],
    drops: bool = False,
) -> tuple[DataFrame, str | None]:
    """What to write next after ``new_rows`` came in, and the column to partition that write by.

    ``merge(current, new_rows)`` gives the rows that replace the current ones; it may not depend on rows of
    other keys, and drop keys only if ``drops`` is set. Only the buckets that ``new_rows`` touch are read and
    returned, unless one of them ends up empty: no folder would stand for it, so all rows are written, in plain files.
    """
    new_rows = new_rows.checkpoint()
    known = current_buckets(spark, writes)
    if known is None:
        current = read_buckets(spark, writes)
        total, column = max(LEAST_BUCKETS, -(-current.count() // ROWS_A_BUCKET)), "bucket_of_{}"
    else:
        total, column = known[0], "changed_of_{}"
        touched = {row[0] for row in new_rows.select(bucket_of(key, total)).distinct().collect()}
        current = read_buckets(spark, writes, touched)
    column = column.format(total)
    if drops:
        keys = new_rows.select(key).unionByName(current.select(key))
        before, after = ({row[0] for row in df.select(bucket_of(key, total)).distinct().collect()} for df in (keys, merge(current, new_rows)))
        if before - after:
            return merge(read_buckets(spark, writes), new_rows), None
    return merge(current, new_rows).withColumn(column, bucket_of(key, total)).repartition(column), column
