"""A small versioned table layout on any Hadoop-compatible file system.

Derived tables (silver, fact, dimensions, marts) are *replaced* by writing a
complete new version directory ``<root>/<layer>/<name>/v<NNNNNNNN>`` and never
overwriting a directory that readers may be scanning; the current version is
the highest one whose write committed (Spark leaves ``_SUCCESS`` on job
commit). Tables that change by key may write only their changed buckets
(:mod:`voltstack.sources.buckets`). Logs (bronze, audit, metric and refresh logs) are append-only
directories written with ``mode("append")``.

This assumes one writer per table at a time, as a scheduled pipeline has.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltstack.sources.buckets import read_buckets

WAREHOUSE_CONF = "voltstack.warehouse.dir"
# What streams add to a log lies in a folder of the log's name with this ending.
STREAMED = "_stream"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from the session (``spark.checkpoint.dir``); raises when unset, since a
    machine-local fallback would break on a multi-node cluster.
    """
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


def default_root(spark: SparkSession, run_name: str) -> str:
    """A fresh warehouse root for one job run.

    ``voltstack.warehouse.dir`` names the warehouse folder; without it the
    session's shared checkpoint folder is used. Each run gets its own
    sub-folder so concurrent runs never share files.
    """
    base = spark.conf.get(WAREHOUSE_CONF, None) or f"{shared_dir(spark)}/voltstack-warehouse"
    return f"{base.rstrip('/')}/{run_name}-{uuid.uuid4().hex[:12]}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path for this run under the session's shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Cuts the lineage without keeping anything on an executor: a lost executor
    costs only the tasks it was running, and the rows never change between uses.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Warehouse:
    """Layered tables under one root folder.

    An append-only log may also have *attached* locations: existing Parquet data
    (for example a bronze table kept elsewhere) that is read as part of the log
    but never written or copied. Appends always go to the warehouse's own folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attached: dict[tuple[str, str], list[str]] = {}

    def attach(self, layer: str, name: str, location: str) -> None:
        """Read ``location`` as part of the log ``layer.name`` (read-only, not copied)."""
        self.attached.setdefault((layer, name), []).append(location)

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # -- versioned, replace-by-new-version tables -------------------------
    def versions(self, layer: str, name: str) -> list[int]:
        base = self.table_dir(layer, name)
        out = []
        for d in list_dirs(self.spark, base):
            if d.startswith("v") and d[1:].isdigit() and path_exists(self.spark, f"{base}/{d}/_SUCCESS"):
                out.append(int(d[1:]))
        return sorted(out)

    def version_path(self, layer: str, name: str, version: int) -> str:
        return f"{self.table_dir(layer, name)}/v{version:08d}"

    def current_path(self, layer: str, name: str) -> str | None:
        vs = self.versions(layer, name)
        return self.version_path(layer, name, vs[-1]) if vs else None

    def version_paths(self, layer: str, name: str) -> list[str]:
        return [self.version_path(layer, name, v) for v in self.versions(layer, name)]

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` as the next version of the table; returns its path.

        The write uses ``errorifexists``, so an existing version is never
        overwritten. ``partition_by`` is the column of a write in buckets.
        """
        base = self.table_dir(layer, name)
        taken = [int(d[1:]) for d in list_dirs(self.spark, base) if d.startswith("v") and d[1:].isdigit()]
        version = (max(taken) if taken else 0) + 1
        path = self.version_path(layer, name, version)
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by)
        return path

    def replace_counted(self, df: DataFrame, layer: str, name: str, partition_by: str | None = None) -> tuple[str, int]:
        """:meth:`replace`, also returning the number of rows written.

        The count is collected by an ``Observation`` during the write itself, so
        the new version is not scanned again.
        """
        obs = Observation()
        path = self.replace(df.observe(obs, F.count(F.lit(1)).alias("rows")), layer, name, partition_by)
        return path, int(obs.get["rows"])

    def read(self, layer: str, name: str) -> DataFrame:
        paths = self.version_paths(layer, name)
        if not paths:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        return read_buckets(self.spark, paths)

    # -- one write per streaming micro-batch --------------------------------
    def epoch_dir(self, layer: str, name: str, epoch: int) -> str:
        return f"{self.table_dir(layer, name)}/epoch={epoch:08d}"

    def epoch_path(self, layer: str, name: str, epoch: int) -> str | None:
        """The committed write of micro-batch ``epoch``, if there is one."""
        base = self.epoch_dir(layer, name, epoch)
        done = [d for d in list_dirs(self.spark, base) if path_exists(self.spark, f"{base}/{d}/_SUCCESS")]
        return f"{base}/{done[0]}" if done else None

    def write_epoch(self, df: DataFrame, layer: str, name: str, epoch: int, partition_by: str | None = None) -> str:
        """Write the rows of micro-batch ``epoch`` unless that is done already; returns their path.

        Every attempt has a folder of its own, so one that stopped midway is in nobody's way.
        """
        path = self.epoch_path(layer, name, epoch)
        if path is None:
            path = f"{self.epoch_dir(layer, name, epoch)}/attempt={uuid.uuid4().hex}"
            df.write.parquet(path, partitionBy=partition_by)
        return path

    def epoch_paths(self, layer: str, name: str, before: int | None = None) -> list[str]:
        """The committed writes in order, optionally only those before a micro-batch."""
        epochs = [int(d.removeprefix("epoch=")) for d in list_dirs(self.spark, self.table_dir(layer, name)) if d.startswith("epoch=")]
        paths = [self.epoch_path(layer, name, e) for e in epochs if before is None or e < before]
        return [p for p in paths if p]

    def read_epochs(self, layer: str, name: str, schema: str, before: int | None = None) -> DataFrame:
        paths = self.epoch_paths(layer, name, before)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    # -- append-only logs ---------------------------------------------------
    def append(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> None:
        """Append rows; ``partition_by`` lays the log out in one folder per value."""
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.table_dir(layer, name))

    def read_log(self, layer: str, name: str, schema: str) -> DataFrame:
        """All rows of a log, including those that streams wrote to ``<name>_stream`` once for each micro-batch."""
        own = self.table_dir(layer, name)
        paths = [*self.attached.get((layer, name), []), *([own] if path_exists(self.spark, own) else [])]
        paths += self.epoch_paths(layer, f"{name}{STREAMED}")
        if not paths:
            return self.spark.createDataFrame([], schema)
        parts = [self.spark.read.schema(schema).parquet(p) for p in paths]
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out
