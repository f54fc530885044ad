"""Data-quality metrics, the metric log and the reports read from it.

The nine attached checks: NULL counts of vehicle id, make and county;
surplus duplicate ids; row count; freshness in seconds; researched rows with a
range of 0 or less; model years outside 1990..year(as_of)+2 (all on silver);
and fact rows whose vehicle key is missing from the vehicle dimension.
All silver checks are computed in one aggregate, i.e. one scan of silver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltstack.functions import join_array
from voltstack.operators import anti_join_not_in

MIN_MODEL_YEAR = 1990
MODEL_YEAR_LEAD = 2  # years past the clock's year that are still valid
STALE_AFTER_SECONDS = 3600

SILVER_TABLE = ("EVREG", "SILVER", "REGISTRATIONS")
FACT_TABLE = ("EVREG", "GOLD", "FACT_REGISTRATION")
SYSTEM_METRIC = ("PLATFORM", "CORE")
CUSTOM_METRIC = ("EVREG", "GOVERNANCE")

METRIC_LOG_SCHEMA = (
    "measurement_time timestamp_ntz, metric_database string, metric_schema string, metric_name string, "
    "table_database string, table_schema string, table_name string, column_names array<string>, value bigint"
)
RUN_SCHEMA = "measurement_time timestamp_ntz, metric_name string, table_name string, column_list string, value bigint"

# (metric name, measured columns, column of the one-row check frame, system metric?)
ATTACHED_CHECKS = [
    ("NULL_COUNT", ["DOL_VEHICLE_ID"], "null_vehicle_id", True),
    ("NULL_COUNT", ["MAKE"], "null_make", True),
    ("NULL_COUNT", ["COUNTY"], "null_county", True),
    ("DUPLICATE_COUNT", ["DOL_VEHICLE_ID"], "duplicate_count", True),
    ("ROW_COUNT", [], "row_count", True),
    ("FRESHNESS", ["INGESTED_AT"], "freshness_seconds", True),
    ("INVALID_RANGE_COUNT", ["ELECTRIC_RANGE", "RANGE_IS_RESEARCHED"], "invalid_range_count", False),
    ("INVALID_MODEL_YEAR_COUNT", ["MODEL_YEAR"], "invalid_model_year_count", False),
]


def _ts(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp_ntz")


def null_count(c: str) -> Column:
    return F.count_if(F.col(c).isNull())


def duplicate_count(c: str) -> Column:
    """Non-NULL values minus distinct non-NULL values."""
    return F.count(F.col(c)) - F.count_distinct(F.col(c))


def freshness(ts: str, as_of) -> Column:
    """Whole seconds from the newest ``ts`` to ``as_of`` (negative if later)."""
    return F.timestamp_diff("SECOND", F.max(F.col(ts)), _ts(as_of))


def range_is_invalid(range_col: str = "electric_range", flag: str = "range_is_researched") -> Column:
    return F.col(flag) & (F.col(range_col) <= 0)


def model_year_is_invalid(as_of, year_col: str = "model_year") -> Column:
    last_valid = F.year(_ts(as_of)) + F.lit(MODEL_YEAR_LEAD)
    return (F.col(year_col) < MIN_MODEL_YEAR) | (F.col(year_col) > last_valid)


def invalid_range(range_col: str = "electric_range", flag: str = "range_is_researched") -> Column:
    return F.count_if(range_is_invalid(range_col, flag))


def invalid_model_year(as_of, year_col: str = "model_year") -> Column:
    return F.count_if(model_year_is_invalid(as_of, year_col))


def silver_checks(silver: DataFrame, as_of) -> DataFrame:
    """All silver checks in one row, from one aggregate over silver."""
    return silver.agg(
        null_count("dol_vehicle_id").cast("bigint").alias("null_vehicle_id"),
        null_count("make").cast("bigint").alias("null_make"),
        null_count("county").cast("bigint").alias("null_county"),
        duplicate_count("dol_vehicle_id").cast("bigint").alias("duplicate_count"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.max("ingested_at").alias("newest_ingested_at"),
        freshness("ingested_at", as_of).cast("bigint").alias("freshness_seconds"),
        invalid_range().cast("bigint").alias("invalid_range_count"),
        invalid_model_year(as_of).cast("bigint").alias("invalid_model_year_count"),
    )


def quality_exceptions(silver_rows: DataFrame, as_of) -> DataFrame:
    """The silver rows behind the counts of :func:`silver_checks`, one row per row and failed check.

    ``silver_rows`` carries the delivery columns (``file_name``, ``file_row_number``,
    ``position``), which say where to find the bad value (``bad_value``, NULL if missing).
    """
    nothing = F.lit(None).cast("string")
    failed = {
        "null_vehicle_id": (F.col("dol_vehicle_id").isNull(), nothing),
        "null_make": (F.col("make").isNull(), nothing),
        "null_county": (F.col("county").isNull(), nothing),
        "invalid_range_count": (range_is_invalid(), F.col("electric_range").cast("string")),
        "invalid_model_year_count": (model_year_is_invalid(as_of), F.col("model_year").cast("string")),
    }
    found = [
        F.when(failed[check][0], F.struct(
            F.lit(name).alias("metric_name"), F.lit(", ".join(cols)).alias("column_list"), failed[check][1].alias("bad_value")
        ))
        for name, cols, check, _ in ATTACHED_CHECKS if check in failed
    ]
    rows = silver_rows.withColumn("found", F.explode(F.filter(F.array(*found), lambda f: f.isNotNull())))
    return rows.select("found.metric_name", "found.column_list", "dol_vehicle_id", "found.bad_value", "file_name", "file_row_number", "position")


def orphan_fact_count(fact: DataFrame, dimension: DataFrame, key: str = "vehicle_key") -> DataFrame:
    """Fact rows whose ``key`` is ``NOT IN`` the dimension's keys (SQL NULL rules).

    The fact is first counted per key (a map-side combinable aggregate), so the
    anti join sees one row per distinct key however many rows share it.
    """
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    orphans = anti_join_not_in(per_key, dimension.select(key), key)
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("orphan_count"))


def unused_key_count(dimension: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Dimension rows whose ``key`` no fact row has."""
    unused = dimension.join(fact.select(key).distinct(), key, "left_anti")
    return unused.agg(F.count(F.lit(1)).alias("unused_count"))


@dataclass(frozen=True)
class TableMetric:
    """A user's own metric of a table, which may look into others.

    ``rule`` gets the measured table and the tables named in ``others``, in that order, and
    returns a DataFrame of one row and one column: the value.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    rule: Callable[..., DataFrame]
    others: tuple[str, ...] = ()


REFERENCE_METRICS = (
    TableMetric("ORPHAN_FACT_COUNT", "FACT_REGISTRATION", ("VEHICLE_KEY",), lambda f, d: orphan_fact_count(f, d, "vehicle_key"), ("DIM_VEHICLE",)),
    TableMetric("ORPHAN_FACT_COUNT", "FACT_REGISTRATION", ("LOCATION_KEY",), lambda f, d: orphan_fact_count(f, d, "location_key"), ("DIM_LOCATION",)),
    TableMetric("UNUSED_KEY_COUNT", "DIM_VEHICLE", ("VEHICLE_KEY",), lambda d, f: unused_key_count(d, f, "vehicle_key"), ("FACT_REGISTRATION",)),
)


def measure_tables(metrics: Sequence[TableMetric], tables: dict[str, DataFrame], as_of) -> DataFrame:
    """The values of ``metrics`` over ``tables`` by name, one row each, as :func:`measure_quality` returns them."""
    rows = [
        metric.rule(tables[metric.table], *[tables[other] for other in metric.others]).toDF("value").select(
            _ts(as_of).alias("measurement_time"),
            F.lit(metric.name).alias("metric_name"),
            F.lit(metric.table).alias("table_name"),
            F.lit(", ".join(metric.columns)).alias("column_list"),
            F.col("value").cast("bigint").alias("value"),
        )
        for metric in metrics
    ]
    return reduce(DataFrame.unionByName, rows)


def measure_quality(silver: DataFrame, fact: DataFrame, vehicles: DataFrame, as_of) -> DataFrame:
    """The nine attached checks as rows: measurement_time, metric_name, table_name, column_list, value.

    One scan of silver and one anti join of fact against the vehicle dimension;
    the two one-row results are reshaped with ``stack`` (no join between them).
    """
    checks = silver_checks(silver, as_of)
    silver_rows = [
        F.struct(
            F.lit(name).alias("metric_name"),
            F.lit(SILVER_TABLE[2]).alias("table_name"),
            F.lit(", ".join(cols)).alias("column_list"),
            F.col(col).cast("bigint").alias("value"),
        )
        for name, cols, col, _ in ATTACHED_CHECKS
    ]
    s = checks.select(F.explode(F.array(*silver_rows)).alias("m")).select("m.*")
    o = orphan_fact_count(fact, vehicles).select(
        F.lit("ORPHAN_FACT_COUNT").alias("metric_name"),
        F.lit(FACT_TABLE[2]).alias("table_name"),
        F.lit("VEHICLE_KEY").alias("column_list"),
        F.col("orphan_count").alias("value"),
    )
    return s.unionByName(o).select(_ts(as_of).alias("measurement_time"), "*")


def to_metric_log(rows: DataFrame) -> DataFrame:
    """Rows of :func:`measure_quality` in the metric-log layout."""
    system = F.col("metric_name").isin([n for n, _, _, sysm in ATTACHED_CHECKS if sysm])
    gold = F.col("table_name") != F.lit(SILVER_TABLE[2])
    cols = F.when(F.col("column_list") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("column_list"), ", ")
    )
    return rows.select(
        "measurement_time",
        F.when(system, F.lit(SYSTEM_METRIC[0])).otherwise(F.lit(CUSTOM_METRIC[0])).alias("metric_database"),
        F.when(system, F.lit(SYSTEM_METRIC[1])).otherwise(F.lit(CUSTOM_METRIC[1])).alias("metric_schema"),
        "metric_name",
        F.when(gold, F.lit(FACT_TABLE[0])).otherwise(F.lit(SILVER_TABLE[0])).alias("table_database"),
        F.when(gold, F.lit(FACT_TABLE[1])).otherwise(F.lit(SILVER_TABLE[1])).alias("table_schema"),
        "table_name",
        cols.alias("column_names"),
        F.col("value").cast("bigint").alias("value"),
    )


def custom_metric(
    df: DataFrame,
    name: str,
    columns: Sequence[str],
    fn: Callable[..., Column],
    as_of,
    table: tuple[str, str, str] = SILVER_TABLE,
) -> DataFrame:
    """Run a user-defined table-to-number metric bound to ``columns`` by position.

    ``fn`` receives one ``Column`` per bound column and returns an aggregate
    ``Column`` (e.g. ``lambda r, f: F.count_if(f & (r <= 0))``). The result is one
    metric-log row.
    """
    value = fn(*[F.col(c) for c in columns])
    return df.agg(value.cast("bigint").alias("value")).select(
        _ts(as_of).alias("measurement_time"),
        F.lit(CUSTOM_METRIC[0]).alias("metric_database"),
        F.lit(CUSTOM_METRIC[1]).alias("metric_schema"),
        F.lit(name.upper()).alias("metric_name"),
        F.lit(table[0]).alias("table_database"),
        F.lit(table[1]).alias("table_schema"),
        F.lit(table[2]).alias("table_name"),
        F.array(*[F.lit(c.upper()) for c in columns]).alias("column_names"),
        "value",
    )


# -- reports over the metric log -------------------------------------------

def freshness_history(log: DataFrame, table_name: str = "REGISTRATIONS", limit_s: int = STALE_AFTER_SECONDS) -> DataFrame:
    """Every FRESHNESS measurement of a table labelled stale (strictly over the limit) or fresh, newest first."""
    label = f"STALE (>{limit_s // 60} min)"
    rows = log.where((F.col("metric_name") == "FRESHNESS") & (F.col("table_name") == F.lit(table_name)))
    return rows.select(
        "measurement_time",
        F.col("value").alias("staleness_seconds"),
        F.when(F.col("value") > limit_s, F.lit(label)).otherwise(F.lit("FRESH")).alias("status"),
    ).orderBy(F.col("measurement_time").desc())


def metric_report(log: DataFrame, database: str = "EVREG", n: int = 100) -> DataFrame:
    """The ``n`` newest measurements of one database with qualified names and the column list as text."""
    rows = log.where(F.col("table_database") == F.lit(database)).select(
        "measurement_time",
        F.concat_ws(".", "metric_database", "metric_schema", "metric_name").alias("dmf_name"),
        "metric_name",
        F.concat_ws(".", "table_schema", "table_name").alias("target_table"),
        join_array("column_names", ", ").alias("columns_checked"),
        F.col("value").alias("metric_value"),
    )
    order = [
        F.col("measurement_time").desc(),
        F.col("metric_name").asc(),
        F.col("columns_checked").asc(),
        F.col("target_table").asc(),
    ]
    return rows.orderBy(*order).limit(n)


def failing_metrics(report: DataFrame) -> DataFrame:
    """Report rows with a value above 0 (every metric counts), plus how many there are."""
    failing = report.where(F.col("metric_value") > 0)
    # The report is bounded by its row limit, so one window over all of it is small.
    return failing.withColumn("failing_total", F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint"))


def metric_totals(report: DataFrame) -> DataFrame:
    """Sum of values per metric name (NULL when all are NULL)."""
    return report.groupBy("metric_name").agg(F.sum("metric_value").cast("bigint").alias("total_value"))
