"""Versioned open-format snapshots of the marts, external tables and consumer views."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltstack.sources.store import Warehouse, path_exists

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def snapshot_location(base: str, table_name: str, version: str) -> str:
    return f"{base.rstrip('/')}/{table_name}/{version}"


def snapshot_export(
    tables: dict[str, DataFrame], base: str, version: str, fmt: str = "parquet"
) -> DataFrame:
    """Write each table as a complete copy at ``base/<table>/<version>``.

    An existing version is never overwritten (the write uses ``errorifexists``
    and the export refuses before writing anything if any target exists), so
    earlier versions stay readable. Returns one row per table with the row count
    read back from the written files.
    """
    if not tables:
        raise ValueError("nothing to export")
    spark = next(iter(tables.values())).sparkSession
    targets = {name: snapshot_location(base, name, version) for name in tables}
    taken = [loc for loc in targets.values() if path_exists(spark, loc)]
    if taken:
        raise FileExistsError(f"snapshot version already exists: {taken}")
    counts = []
    for name, df in tables.items():
        obs = Observation()
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt).save(targets[name])
        counts.append((name, version, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "table_name string, version string, row_count bigint")


def snapshot_read(spark: SparkSession, base: str, table_name: str, version: str, fmt: str = "parquet") -> DataFrame:
    """Read one pinned version of an exported table."""
    return spark.read.format(fmt).load(snapshot_location(base, table_name, version))


def snapshot_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed per county between two versions of the county mart, unchanged counties included.

    Counts and ranks are NULL in a version that lacks the county; for ``count_change`` a
    missing count is 0. A NULL county is compared like any other.
    """
    versions = {"old": old, "new": new}
    tagged = [df.select("county", "registration_count", "county_rank", F.lit(v).alias("v")) for v, df in versions.items()]
    # One row per county and version: grouping the union needs no join and pairs NULL with NULL.
    both = tagged[0].unionByName(tagged[1]).groupBy("county").agg(
        *[F.max(F.when(F.col("v") == v, F.col("registration_count"))).alias(f"{v}_count") for v in versions],
        *[F.max(F.when(F.col("v") == v, F.col("county_rank"))).alias(f"{v}_rank") for v in versions],
    )
    change = F.coalesce("new_count", F.lit(0)) - F.coalesce("old_count", F.lit(0))
    return both.select("county", "old_count", "new_count", change.cast("bigint").alias("count_change"), "old_rank", "new_rank")


def register_external(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Expose existing files as a catalog table named ``name``; the files are not copied.

    A table of the same name is replaced; since it is external, dropping it
    leaves its files untouched.
    """
    if not _NAME.match(name):
        raise ValueError(f"invalid table name: {name}")
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            # Dropping a managed table would delete its data; only external ones are replaced.
            raise FileExistsError(f"{name} exists as a {kind.lower()} table; not replacing it")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source=fmt)
    return spark.table(name)


def _point_view(spark: SparkSession, view: str, location: str, fmt: str = "parquet") -> None:
    files = location.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {fmt}.`{files}`")


def follow_marts(wh: Warehouse, views: dict[str, str]) -> None:
    """Point the views published over this warehouse's marts (mart -> view) at their current versions.

    Views that do not exist, or that show other files, are left alone.
    """
    for mart, view in views.items():
        if wh.spark.catalog.tableExists(view):
            shown = wh.spark.sql(f"SHOW CREATE TABLE {view}").first()[0]
            if f"{wh.table_dir('gold', mart)}/" in shown:
                _point_view(wh.spark, view, wh.current_path("gold", mart))


def publish_views(spark: SparkSession, marts: dict[str, str], allow_list: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """Create or replace one consumer view per mart, ``<view> = SELECT * FROM <mart files>``.

    ``marts`` maps a mart name to the location of its current version;
    ``allow_list`` maps each publishable mart name to its view name. Anything not
    on the allow-list (row-level tables in particular) is refused. Returns one row
    per view with its row count.
    """
    refused = [m for m in marts if m not in allow_list]
    if refused:
        raise PermissionError(f"not on the publication allow-list: {refused}")
    counts = []
    for mart, location in marts.items():
        view = allow_list[mart]
        if not _NAME.match(view):
            raise ValueError(f"invalid view name: {view}")
        _point_view(spark, view, location, fmt)
        counts.append((view, spark.table(view).count()))
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


