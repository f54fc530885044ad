"""Ready-to-run jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per input (``ev_raw.parquet``, ``stage_files.parquet``,
``run_audit_log.parquet``, ``dq_metric_log.parquet``, ``refresh_log.parquet``),
and returns a DataFrame. Jobs that must write tables write them into a fresh
warehouse folder (see :func:`voltstack.sources.store.default_root`) and return
what they read back from the written files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack import DEFAULT_AS_OF
from voltstack.operators import labelled_counts
from voltstack.plans import audit, daily, gold, insights, monitoring, quality, quarantine, redelivery, semantic, silver
from voltstack.sources import (
    Warehouse,
    default_root,
    publish_views as _publish_views,
    register_external,
    snapshot_location,
    snapshot_export as _snapshot_export,
    snapshot_changes as _snapshot_changes,
    snapshot_read as _snapshot_read,
    stage_list as _stage_list,
    stage_preview as _stage_preview,
)

SNAPSHOT_VERSION = "v1"
# An example conversation: a make in a county, two follow-ups, a new question, one beyond the model.
DIALOGUE = (
    "How many Teslas are registered in Kestrel county?",
    "How many of those are from 2022?",
    "Split them by city",
    "How many BEVs from 2022 are registered in each county?",
    "How many red cars are registered?",
)
EXTERNAL_COUNTY_TABLE = "agg_adoption_by_county_snapshot"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _warehouse(spark: SparkSession, run: str) -> Warehouse:
    return Warehouse(spark, default_root(spark, run))


def _silver(spark: SparkSession, tables_dir: str, run: str) -> tuple[Warehouse, DataFrame]:
    wh = _warehouse(spark, run)
    return wh, daily.refresh_silver(wh, read_table(spark, tables_dir, "ev_raw"))


def _star(spark: SparkSession, tables_dir: str, run: str, wa_only: bool = True) -> DataFrame:
    _, current = _silver(spark, tables_dir, run)
    return gold.star_counts(
        gold.fact_registration(current), gold.dim_vehicle(current), gold.dim_location(current), wa_only
    )


def _marts(spark: SparkSession, tables_dir: str, run: str) -> Warehouse:
    """A warehouse holding the three marts, written from a freshly built silver version."""
    wh, current = _silver(spark, tables_dir, run)
    built = gold.build_gold(current)
    daily.write_tables(wh, "gold", {n: built[n] for n in gold.MART_EXPORT_NAMES}, parallel=3)
    return wh


def _mart_frames(spark: SparkSession, tables_dir: str, run: str) -> dict[str, DataFrame]:
    """The three marts over a freshly written silver version, without writing gold.

    Dashboard figures only need the marts; building them straight from the
    written silver skips four table writes and their read-backs.
    """
    _, current = _silver(spark, tables_dir, run)
    built = gold.build_gold(current)
    return {name: built[name] for name in ("mart_year_make", "mart_county_adoption", "mart_type_share")}


def _attach(wh: Warehouse, tables_dir: str, table: str, layer: str, name: str) -> None:
    """Use an existing input table as the start of a warehouse log, without copying it."""
    wh.attach(layer, name, f"{tables_dir.rstrip('/')}/{table}.parquet")


def _batch_id(spark: SparkSession, as_of: str) -> str:
    return daily.batch_name(spark, as_of)


# -- bronze and silver -------------------------------------------------------

def flatten_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every bronze document's data array: lineage, 0-based position, compact JSON."""
    return silver.flatten_envelope(read_table(spark, tables_dir, "ev_raw"))


def positional_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened elements typed into silver columns (with lineage), before deduplication."""
    return silver.positional_rows(read_table(spark, tables_dir, "ev_raw"))


def silver_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver: one row per vehicle id, the newest delivered row; written as a new version."""
    _, current = _silver(spark, tables_dir, "silver")
    return current


def superseded_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened rows that lost deduplication, with the winning row's file and position."""
    return silver.superseded_rows(read_table(spark, tables_dir, "ev_raw"))


def stale_overwrites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose newer data was overwritten by an old extract delivered late, and what that set back."""
    return silver.stale_overwrites(read_table(spark, tables_dir, "ev_raw"))


def vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each vehicle's registration changed over all delivered extracts, with periods of validity."""
    return silver.vehicle_history(read_table(spark, tables_dir, "ev_raw"))


def quarantine_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened bronze rows, distinct non-NULL vehicle ids, and rows deduplication discards."""
    return silver.quarantine_count(read_table(spark, tables_dir, "ev_raw"))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of flattened bronze, silver and fact side by side."""
    bronze = read_table(spark, tables_dir, "ev_raw")
    _, current = _silver(spark, tables_dir, "layers")
    return audit.layer_counts(silver.exploded_rows(bronze), current, gold.fact_registration(current))


# -- gold ----------------------------------------------------------------------

def _one_gold_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    wh, current = _silver(spark, tables_dir, name)
    wh.replace(gold.build_gold(current)[name], "gold", name)
    return wh.read("gold", name)


def fact_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table over freshly built silver, written and read back."""
    return _one_gold_table(spark, tables_dir, "fact_registration")


def dim_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle dimension over freshly built silver, written and read back."""
    return _one_gold_table(spark, tables_dir, "dim_vehicle")


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension over freshly built silver, written and read back."""
    return _one_gold_table(spark, tables_dir, "dim_location")


def dim_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Utility dimension over freshly built silver, written and read back."""
    return _one_gold_table(spark, tables_dir, "dim_utility")


def mart_year_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Washington registrations by model year, make and EV type, with researched range and year share."""
    return _one_gold_table(spark, tables_dir, "mart_year_make")


def mart_county_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Washington registrations by county with distinct makes and models, year span and rank."""
    return _one_gold_table(spark, tables_dir, "mart_county_adoption")


def mart_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Washington registrations by county and EV type with the type's share of the county."""
    return _one_gold_table(spark, tables_dir, "mart_type_share")


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild fact, dimensions and marts from one silver version; row count per written table."""
    wh, current = _silver(spark, tables_dir, "gold_refresh")
    return daily.gold_refresh(wh, current, DEFAULT_AS_OF)


def catch_up_refresh(spark: SparkSession, tables_dir: str, refreshed_to: str = "2024-03-24 12:00:00") -> DataFrame:
    """Bring silver and gold that hold the loads up to ``refreshed_to`` up to date; what each later load gave."""
    wh = _warehouse(spark, "catch_up")
    _attach(wh, tables_dir, "ev_raw", "bronze", "ev_raw")
    early = daily.bronze(wh).where(F.col("ingested_at") <= F.lit(refreshed_to).cast("timestamp_ntz"))
    daily.refresh_silver(wh, early)
    wh.append(early.select(*daily.MERGED).distinct(), "silver", "merged_loads")
    daily.gold_refresh(wh, daily.current_silver(wh), refreshed_to)
    return daily.catch_up_refresh(wh, DEFAULT_AS_OF)


# -- semantic model and named queries ------------------------------------------

def registrations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Washington registrations per vehicle model year."""
    return semantic.registrations_by_year(_star(spark, tables_dir, "by_year")).orderBy(
        F.col("model_year").asc_nulls_last()
    )


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations per model year with the previous present year's count and percent growth."""
    return semantic.yoy_growth(_star(spark, tables_dir, "yoy"))


def top_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty Washington counties with the most registrations."""
    return semantic.top_counties(_star(spark, tables_dir, "top_counties"))


def type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Washington registrations per EV type."""
    return semantic.type_breakdown(_star(spark, tables_dir, "types"))


def make_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county with at least ten star rows: all rows and those of one make (TESLA by default)."""
    return semantic.make_by_county(_star(spark, tables_dir, "make_by_county"))


def cafv_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Washington star rows per clean-fuel eligibility status."""
    return semantic.cafv_breakdown(_star(spark, tables_dir, "cafv"))


def cafv_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of Washington star rows in each clean-fuel eligibility status."""
    return semantic.cafv_share(_star(spark, tables_dir, "cafv_share"))


def avg_range_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean dimension range of researched Washington vehicles per model year."""
    return semantic.avg_range_by_year(_star(spark, tables_dir, "avg_range"))


def utility_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Washington registrations and star rows per electric utility."""
    _, current = _silver(spark, tables_dir, "utilities")
    return semantic.utility_breakdown(
        gold.fact_registration(current), gold.dim_utility(current), gold.dim_location(current)
    )


def model_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the semantic model's three unique keys and two fact-to-dimension relationships."""
    _, current = _silver(spark, tables_dir, "model_keys")
    return semantic.model_key_violations(
        gold.fact_registration(current), gold.dim_vehicle(current), gold.dim_location(current)
    )


def semantic_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example request: registrations and researched mean range by county and powertrain."""
    star = _star(spark, tables_dir, "semantic", wa_only=False)
    return semantic.semantic_query(star, ["region", "powertrain"], ["registrations", "rows", "avg_range"])


def model_requests(spark: SparkSession, tables_dir: str, requests: Sequence[semantic.ModelRequest] | None = None) -> DataFrame:
    """Registrations by any dimension of the model; by default five example requests, the last one refused."""
    _, current = _silver(spark, tables_dir, "model_requests")
    if requests is None:
        first = current.agg(F.min("dol_vehicle_id")).first()[0]
        requests = [
            semantic.ModelRequest(("utility_key", "brand")),
            semantic.ModelRequest(("VIN_PREFIX",)),
            semantic.ModelRequest(("registration_key", "region"), {"dol_vehicle_id": first}, all_states=True),
            semantic.ModelRequest(("year",), all_states=True),
            semantic.ModelRequest(("base_msrp",)),
        ]
    return semantic.model_requests(gold.fact_registration(current), gold.dim_vehicle(current), gold.dim_location(current), requests)


def ask_question(
    spark: SparkSession, tables_dir: str, question: str = "What is Tesla market share by county?"
) -> DataFrame:
    """Answer a question in plain words over the semantic model (default: one make's share by county)."""
    star = _star(spark, tables_dir, "question", wa_only=False)
    return semantic.answer(star, semantic.resolve_question(question))


def question_dialogue(spark: SparkSession, tables_dir: str, questions: Sequence[str] = DIALOGUE) -> DataFrame:
    """Answer a conversation about registrations, follow-up questions in the light of earlier ones."""
    return semantic.dialogue(_star(spark, tables_dir, "dialogue", wa_only=False).checkpoint(), questions)


# -- dashboard figures -----------------------------------------------------------

def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard headline: total registrations, county rows, distinct makes, top county."""
    m = _mart_frames(spark, tables_dir, "kpis")
    return insights.headline_kpis(m["mart_year_make"], m["mart_county_adoption"])


def top_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen makes with the most Washington registrations."""
    return insights.top_makes(_mart_frames(spark, tables_dir, "top_makes")["mart_year_make"])


def county_drilldown(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """One county's registrations (default: the top county's) split by EV type, with the county total."""
    m = _mart_frames(spark, tables_dir, "drilldown")
    return insights.county_drilldown(m["mart_type_share"], m["mart_county_adoption"], county)


def make_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per make: registrations and the plain mean of its groups' average ranges."""
    return insights.make_summary(_mart_frames(spark, tables_dir, "make_summary")["mart_year_make"])


def bev_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery versus plug-in hybrid registrations and the battery share."""
    return insights.bev_share(_mart_frames(spark, tables_dir, "bev_share")["mart_year_make"])


def range_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations with and without a known average range, and the percent excluded."""
    return insights.range_coverage(_mart_frames(spark, tables_dir, "range_coverage")["mart_year_make"])


def weighted_range_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration-weighted mean range per model year over groups with a known range."""
    return insights.weighted_range_by_year(_mart_frames(spark, tables_dir, "weighted_range")["mart_year_make"])


def county_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct counties for the county filter."""
    return insights.county_list(_mart_frames(spark, tables_dir, "county_list")["mart_type_share"])


def type_by_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model year by EV type matrix of registrations."""
    return insights.type_by_year_pivot(_mart_frames(spark, tables_dir, "type_pivot")["mart_year_make"])


# -- data quality ------------------------------------------------------------------

def _checks(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    _, current = _silver(spark, tables_dir, run)
    return quality.silver_checks(current, DEFAULT_AS_OF)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL vehicle ids, makes and counties in silver."""
    return _checks(spark, tables_dir, "nulls").select("null_vehicle_id", "null_make", "null_county")


def duplicate_id_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus non-NULL vehicle ids in silver (0 when deduplication works)."""
    return _checks(spark, tables_dir, "duplicates").select("duplicate_count")


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of silver and fact."""
    _, current = _silver(spark, tables_dir, "row_counts")
    fact = gold.fact_registration(current)
    one = F.count(F.lit(1))
    return labelled_counts(
        [("REGISTRATIONS", current, one), ("FACT_REGISTRATION", fact, one)], label="table_name"
    )


def freshness_seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest ingest time in silver and the seconds from it to the clock."""
    return _checks(spark, tables_dir, "freshness").select("newest_ingested_at", "freshness_seconds")


def invalid_range_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows marked researched with a range of 0 or less."""
    return _checks(spark, tables_dir, "invalid_range").select("invalid_range_count")


def invalid_model_year_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows with a model year before 1990 or after the clock's year plus two."""
    return _checks(spark, tables_dir, "invalid_year").select("invalid_model_year_count")


def orphan_fact_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose vehicle key is NOT IN the vehicle dimension (SQL NULL rules)."""
    _, current = _silver(spark, tables_dir, "orphans")
    return quality.orphan_fact_count(gold.fact_registration(current), gold.dim_vehicle(current))


def quality_metrics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the nine checks on silver and fact, append them to the metric log, return them."""
    wh, current = _silver(spark, tables_dir, "quality_run")
    built = gold.build_gold(current)
    # The checks read only the fact and the vehicle dimension.
    daily.write_tables(wh, "gold", {n: built[n] for n in ("fact_registration", "dim_vehicle")})
    _attach(wh, tables_dir, "dq_metric_log", "governance", "dq_metric_log")
    return daily.measure(wh, current, DEFAULT_AS_OF)


def quality_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver rows that fail a quality check, and where in the landed files they came from."""
    wh, _ = _silver(spark, tables_dir, "exceptions")
    return quality.quality_exceptions(wh.read("silver", "registrations"), DEFAULT_AS_OF)


def custom_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Example user metric: silver rows whose location could not be parsed, logged to the metric log."""
    wh, current = _silver(spark, tables_dir, "custom_metric")
    _attach(wh, tables_dir, "dq_metric_log", "governance", "dq_metric_log")
    row = quality.custom_metric(
        current, "MISSING_LOCATION_COUNT", ["vehicle_location"], lambda loc: F.count_if(loc.isNull()), DEFAULT_AS_OF
    )
    wh.append(row, "governance", "dq_metric_log")
    return daily.metric_log(wh).where(F.col("metric_name") == "MISSING_LOCATION_COUNT")


def cross_table_metrics(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, refreshed_to: str = "2024-03-24 12:00:00",
    metrics: Sequence[quality.TableMetric] = quality.REFERENCE_METRICS,
) -> DataFrame:
    """Metrics over several tables, while the dimensions have only been refreshed up to ``refreshed_to``."""
    wh, current = _silver(spark, tables_dir, "cross_table_metrics")
    _attach(wh, tables_dir, "dq_metric_log", "governance", "dq_metric_log")
    seen = read_table(spark, tables_dir, "ev_raw").where(F.col("ingested_at") <= F.lit(refreshed_to).cast("timestamp_ntz"))
    older = daily.refresh_silver(_warehouse(spark, "cross_table_metrics_older"), seen)
    tables = {"FACT_REGISTRATION": gold.fact_registration(current), "DIM_VEHICLE": gold.dim_vehicle(older), "DIM_LOCATION": gold.dim_location(older)}
    rows = quality.measure_tables(metrics, tables, as_of).checkpoint()
    wh.append(quality.to_metric_log(rows), "governance", "dq_metric_log")
    return rows


def freshness_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every freshness measurement of silver, labelled stale or fresh, newest first."""
    return quality.freshness_history(read_table(spark, tables_dir, "dq_metric_log"))


def metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred newest measurements of one database with qualified names."""
    return quality.metric_report(read_table(spark, tables_dir, "dq_metric_log"))


def failing_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows with a value above zero, and their number."""
    return quality.failing_metrics(quality.metric_report(read_table(spark, tables_dir, "dq_metric_log")))


def metric_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of report values per metric name."""
    return quality.metric_totals(quality.metric_report(read_table(spark, tables_dir, "dq_metric_log")))


# -- reconciliation and monitoring ------------------------------------------------

def reconcile_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile bronze, silver and fact; append the audit row to the log and return it."""
    wh, current = _silver(spark, tables_dir, "reconcile")
    wh.replace(gold.fact_registration(current), "gold", "fact_registration")
    _attach(wh, tables_dir, "ev_raw", "bronze", "ev_raw")
    _attach(wh, tables_dir, "run_audit_log", "governance", "pipeline_audit")
    return daily.reconcile(wh, _batch_id(spark, DEFAULT_AS_OF), DEFAULT_AS_OF)


def failure_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert row if a run in the last hour ended FAIL or WARN, else nothing."""
    return audit.failure_alert(read_table(spark, tables_dir, "run_audit_log"), DEFAULT_AS_OF)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message row for the latest reconciliation run."""
    return audit.run_summary(read_table(spark, tables_dir, "run_audit_log"), DEFAULT_AS_OF)


def mismatch_causes(spark: SparkSession, tables_dir: str, max_lag: str = "10 minutes") -> DataFrame:
    """For each failed reconciliation check, whether refresh lag explains it."""
    return audit.mismatch_causes(read_table(spark, tables_dir, "run_audit_log"), read_table(spark, tables_dir, "refresh_log"), max_lag)


def reconciliation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty newest reconciliation runs."""
    return audit.reconciliation_history(read_table(spark, tables_dir, "run_audit_log"))


def system_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layer counts and the latest reconciliation status in one row."""
    return audit.system_health(layer_counts(spark, tables_dir), read_table(spark, tables_dir, "run_audit_log"))


def refresh_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per derived table: latest refresh settings and the newest data time reached."""
    return monitoring.refresh_status(read_table(spark, tables_dir, "refresh_log"))


# -- exports, external tables and views ---------------------------------------------

def _exported(spark: SparkSession, tables_dir: str, run: str) -> tuple[Warehouse, str, DataFrame]:
    wh = _marts(spark, tables_dir, run)
    base = f"{wh.root}/exports"
    marts = {gold.MART_EXPORT_NAMES[m]: wh.read("gold", m) for m in gold.MART_EXPORT_NAMES}
    counts = _snapshot_export(marts, base, SNAPSHOT_VERSION)
    return wh, base, counts


def snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the three marts as immutable versioned Parquet copies; rows per export."""
    return _exported(spark, tables_dir, "export")[2]


def snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The county mart read back from its exported version."""
    _, base, _ = _exported(spark, tables_dir, "snapshot_read")
    return _snapshot_read(spark, base, "agg_adoption_by_county", SNAPSHOT_VERSION)


def snapshot_changes(spark: SparkSession, tables_dir: str, old_time: str = "2024-03-01 00:00:00") -> DataFrame:
    """Export the county mart as of ``old_time`` and as of now, and compare the two exports."""
    wh, name = _warehouse(spark, "snapshot_changes"), gold.MART_EXPORT_NAMES["mart_county_adoption"]
    rows = read_table(spark, tables_dir, "ev_raw")
    is_old = F.coalesce(F.col("ingested_at") <= F.lit(old_time).cast("timestamp_ntz"), F.lit(False))
    for version, refresh in (
        ("old", lambda: daily.refresh_silver(wh, rows.where(is_old))),
        ("new", lambda: daily.merge_silver(wh, rows.where(~is_old))),
    ):
        _snapshot_export({name: gold.build_gold(refresh())["mart_county_adoption"]}, f"{wh.root}/exports", version)
    return _snapshot_changes(*[_snapshot_read(spark, f"{wh.root}/exports", name, v) for v in ("old", "new")])


def export_top_counties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The first ten counties by rank, read from the exported county mart."""
    _, base, _ = _exported(spark, tables_dir, "export_top")
    snap = _snapshot_read(spark, base, "agg_adoption_by_county", SNAPSHOT_VERSION)
    return snap.orderBy(F.col("county_rank").asc(), F.col("county").asc_nulls_last()).limit(k)


def export_county_mix(spark: SparkSession, tables_dir: str, county: str | None = None) -> DataFrame:
    """One county's EV-type shares (default: the top county), read from the exported type-share mart."""
    _, base, _ = _exported(spark, tables_dir, "export_mix")
    counties = _snapshot_read(spark, base, "agg_adoption_by_county", SNAPSHOT_VERSION)
    shares = _snapshot_read(spark, base, "agg_ev_type_share_by_county", SNAPSHOT_VERSION)
    # The top county is one row, so the broadcast is size-safe.
    chosen = F.broadcast(insights.top_county(counties))
    mix = shares.join(chosen, "county", "left_semi") if county is None else shares.where(F.col("county") == county)
    return mix.select("county", "ev_type", "registration_count", "pct_of_county").orderBy(
        F.col("pct_of_county").desc(), F.col("ev_type").asc_nulls_last()
    )


def register_external_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register an exported county-mart version as a catalog table and query it."""
    _, base, _ = _exported(spark, tables_dir, "external")
    register_external(spark, EXTERNAL_COUNTY_TABLE, snapshot_location(base, "agg_adoption_by_county", SNAPSHOT_VERSION))
    return spark.sql(f"SELECT * FROM {EXTERNAL_COUNTY_TABLE}")


def publish_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the three consumer views over the marts; rows per view."""
    wh = _marts(spark, tables_dir, "views")
    marts = {m: wh.current_path("gold", m) for m in gold.VIEW_NAMES}
    return _publish_views(spark, marts, gold.VIEW_NAMES)


# -- landing folder and bronze ----------------------------------------------------

def stage_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files in the landing folder with size and modification time."""
    return _stage_list(read_table(spark, tables_dir, "stage_files"))


def stage_preview(spark: SparkSession, tables_dir: str, file_path: str | None = None, n: int = 5) -> DataFrame:
    """Preview one landed file; by default the first ``.json`` file by path."""
    stage = read_table(spark, tables_dir, "stage_files")
    if file_path is None:
        first = stage.where(F.col("file_path").endswith(".json")).agg(F.min("file_path")).first()[0]
        if first is None:
            return spark.createDataFrame([], "file_row_number bigint, raw_record string")
        file_path = first
    return _stage_preview(stage, file_path, n)


def bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landing folder's not-yet-loaded .json files to bronze; the appended rows."""
    wh = _warehouse(spark, "bronze_ingest")
    _attach(wh, tables_dir, "ev_raw", "bronze", "ev_raw")
    stage = read_table(spark, tables_dir, "stage_files")
    return daily.ingest(wh, stage, _batch_id(spark, DEFAULT_AS_OF), DEFAULT_AS_OF)


def quarantine_load(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, batch_id: str | None = None) -> DataFrame:
    """Load new files past malformed content; every document or element that was set aside, with its reason."""
    wh = _warehouse(spark, "quarantine_load")
    _attach(wh, tables_dir, "ev_raw", "bronze", "ev_raw")
    aside = quarantine.quarantine_load(wh, read_table(spark, tables_dir, "stage_files"), batch_id or _batch_id(spark, as_of), as_of)
    return aside.select("file_name", "file_row_number", "position", "reason")


def redelivered_files(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, batch_id: str | None = None) -> DataFrame:
    """Take in files that were replaced after loading; per vehicle in them, what that changes in silver."""
    wh, _ = _silver(spark, tables_dir, "redelivered_files")
    _attach(wh, tables_dir, "ev_raw", "bronze", "ev_raw")
    return redelivery.redelivered_files(wh, read_table(spark, tables_dir, "stage_files"), batch_id or _batch_id(spark, as_of), as_of)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, refresh silver and gold, measure, reconcile and summarise; the run's audit row."""
    wh = _warehouse(spark, "daily_run")
    _attach(wh, tables_dir, "ev_raw", "bronze", "ev_raw")
    stage = read_table(spark, tables_dir, "stage_files")
    return daily.daily_run(wh, stage, DEFAULT_AS_OF)




# -- streaming ---------------------------------------------------------------------

def _stream_dirs(wh: Warehouse) -> str:
    return f"{wh.root}/_checkpoints"


def _landed(tables_dir: str) -> str:
    """The table of landed files is itself read as a stream; the pattern fits a file and a folder."""
    return f"{tables_dir.rstrip('/')}/stage_files.parquet*"


def ingest_new_files_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Stream the landed files into an empty bronze table; its rows afterwards."""
    from voltstack.streaming import ingest_new_files_stream as run, listed_files

    wh = _warehouse(spark, "ingest_stream")
    run(listed_files(spark, _landed(tables_dir)), wh, checkpoint or f"{_stream_dirs(wh)}/ingest").awaitTermination()
    return daily.bronze(wh)


def silver_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bronze table into silver with upserts; returns silver after the stream ends."""
    from voltstack.streaming import silver_stream_upsert as run
    from voltstack.streaming.state import current_silver

    wh = _warehouse(spark, "silver_stream")
    query = run(spark, tables_dir, wh, f"{_stream_dirs(wh)}/silver", glob="ev_raw.parquet")
    query.awaitTermination()
    return current_silver(wh)


def stream_refresh_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh status of silver as logged by the stream that keeps it current."""
    from voltstack.streaming import silver_stream_upsert as run
    from voltstack.streaming.state import refreshes

    wh = _warehouse(spark, "stream_refresh_log")
    run(spark, tables_dir, wh, f"{_stream_dirs(wh)}/silver", glob="ev_raw.parquet").awaitTermination()
    return monitoring.refresh_status(refreshes(wh))


def continuous_refresh(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Stream the landed files into bronze, silver, gold and the metric log; the published county view afterwards.

    With the ``checkpoint`` of an earlier run only table files that came since are read.
    """
    from voltstack.streaming import continuous_refresh as run, listed_files

    wh = _warehouse(spark, "continuous_refresh")
    _attach(wh, tables_dir, "ev_raw", "bronze", "ev_raw")
    daily.catch_up_refresh(wh, DEFAULT_AS_OF)
    _publish_views(spark, {m: wh.current_path("gold", m) for m in gold.VIEW_NAMES}, gold.VIEW_NAMES)
    files = listed_files(spark, _landed(tables_dir))
    run(files, wh, checkpoint or f"{_stream_dirs(wh)}/refresh", DEFAULT_AS_OF).awaitTermination()
    return spark.table(gold.VIEW_NAMES["mart_county_adoption"])


def metrics_on_change_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bronze table, keep silver current and measure the checks after every load."""
    from voltstack.streaming import metrics_on_change_stream as run
    from voltstack.streaming.metrics import logged_measurements

    wh = _warehouse(spark, "metrics_stream")
    query = run(spark, tables_dir, wh, f"{_stream_dirs(wh)}/metrics", glob="ev_raw.parquet")
    query.awaitTermination()
    return logged_measurements(wh)


def incident_stream(spark: SparkSession, tables_dir: str, checkpoint: str | None = None) -> DataFrame:
    """Stream the reconciliation log into incidents, each with its first run, its end and its worst status."""
    from voltstack.streaming import incident_stream as run
    from voltstack.streaming.incidents import audit_stream, incidents

    wh = _warehouse(spark, "incidents")
    runs = audit_stream(spark, f"{tables_dir.rstrip('/')}/run_audit_log.parquet*")
    run(runs, wh, checkpoint or f"{_stream_dirs(wh)}/incidents").awaitTermination()
    return incidents(wh)
