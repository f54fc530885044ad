"""Reference SQL (DuckDB dialect) for the jobs in :mod:`voltstack.plans.jobs`.

Each statement recomputes a job's result from the input tables, registered as
views under their own names (``ev_raw``, ``stage_files``, ``run_audit_log``,
``dq_metric_log``, ``refresh_log``). The tests run both sides on the same
tables and compare the rows; the SQL is an independent statement of what each
job returns, not the way the job computes it.
"""

from __future__ import annotations

import re

AS_OF = "TIMESTAMP '2024-04-01 06:30:00'"

# Every element of every document's data array, with lineage.
FLAT = """
flat AS (
    SELECT file_name, file_row_number, batch_id, ingested_at,
           CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS position,
           unnest(els) AS e
    FROM (
        SELECT file_name, file_row_number, batch_id, ingested_at,
               CASE WHEN json_type(raw_record, '$.data') = 'ARRAY'
                    THEN json_extract(raw_record, '$.data[*]') END AS els
        FROM ev_raw
    )
)"""

TYPED = """
typed AS (
    SELECT
        e->>21 AS dol_vehicle_id,
        e->>8 AS vin_prefix,
        e->>9 AS county,
        e->>10 AS city,
        e->>11 AS state,
        e->>12 AS postal_code,
        CAST(CAST(e->>13 AS DECIMAL(38,0)) AS INTEGER) AS model_year,
        upper(trim(e->>14)) AS make,
        e->>15 AS model,
        e->>16 AS ev_type,
        e->>17 AS cafv_eligibility,
        CAST(CAST(e->>18 AS DECIMAL(38,0)) AS INTEGER) AS electric_range,
        nullif(CAST(CAST(e->>19 AS DECIMAL(38,0)) AS BIGINT), 0) AS base_msrp,
        CAST(CAST(e->>20 AS DECIMAL(38,0)) AS INTEGER) AS legislative_district,
        CASE WHEN TRY_CAST(regexp_extract(e->>22, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 1) AS DOUBLE) IS NOT NULL
              AND TRY_CAST(regexp_extract(e->>22, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 2) AS DOUBLE) IS NOT NULL
             THEN struct_pack(
                 lon := TRY_CAST(regexp_extract(e->>22, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 1) AS DOUBLE),
                 lat := TRY_CAST(regexp_extract(e->>22, '^\\s*POINT\\s*\\(\\s*(\\S+)\\s+(\\S+)\\s*\\)\\s*$', 2) AS DOUBLE))
        END AS vehicle_location,
        e->>23 AS electric_utility,
        e->>24 AS census_tract,
        NOT (e->>17 ILIKE '%not been researched%') AS range_is_researched,
        (e->>11 = 'WA') AS is_wa_registration,
        ingested_at, file_name, file_row_number, position
    FROM flat
)"""

SILVER = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id
        ORDER BY ingested_at DESC, file_name DESC, file_row_number DESC, position DESC) AS rn
    FROM typed
),
silver AS (
    SELECT dol_vehicle_id, vin_prefix, county, city, state, postal_code, model_year, make, model,
           ev_type, cafv_eligibility, electric_range, base_msrp, legislative_district, vehicle_location,
           electric_utility, census_tract, range_is_researched, is_wa_registration, ingested_at
    FROM ranked WHERE rn = 1
)"""

GOLD = """
fact AS (
    SELECT md5(dol_vehicle_id) AS registration_key, dol_vehicle_id, vin_prefix,
           md5(coalesce(make, '') || '|' || coalesce(model, '') || '|' || coalesce(CAST(model_year AS VARCHAR), '')
               || '|' || coalesce(ev_type, '') || '|' || coalesce(cafv_eligibility, '')) AS vehicle_key,
           md5(coalesce(county, '') || '|' || coalesce(city, '') || '|' || coalesce(state, '') || '|'
               || coalesce(postal_code, '')) AS location_key,
           md5(coalesce(electric_utility, '')) AS utility_key,
           model_year, base_msrp, vehicle_location, ingested_at
    FROM silver
),
dim_vehicle AS (
    SELECT md5(coalesce(make, '') || '|' || coalesce(model, '') || '|' || coalesce(CAST(model_year AS VARCHAR), '')
               || '|' || coalesce(ev_type, '') || '|' || coalesce(cafv_eligibility, '')) AS vehicle_key,
           make, model, model_year, ev_type, cafv_eligibility,
           max(electric_range) AS electric_range, bool_or(range_is_researched) AS range_is_researched
    FROM silver GROUP BY make, model, model_year, ev_type, cafv_eligibility
),
dim_location AS (
    SELECT md5(coalesce(county, '') || '|' || coalesce(city, '') || '|' || coalesce(state, '') || '|'
               || coalesce(postal_code, '')) AS location_key,
           county, city, state, postal_code,
           max(legislative_district) AS legislative_district, max(census_tract) AS census_tract,
           bool_or(is_wa_registration) AS is_wa_registration
    FROM silver GROUP BY county, city, state, postal_code
),
dim_utility AS (
    SELECT md5(coalesce(electric_utility, '')) AS utility_key, max(electric_utility) AS electric_utility
    FROM silver GROUP BY 1
),
star AS (
    SELECT f.registration_key, v.model_year, v.make, v.model, v.ev_type, v.cafv_eligibility,
           v.electric_range, v.range_is_researched, l.county
    FROM fact f
    JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key
    JOIN dim_location l ON f.location_key = l.location_key
    WHERE l.is_wa_registration
)"""

# round(num / den, d) half away from zero in exact integer arithmetic; NULL when den is 0.
def _ratio(num: str, den: str, digits: int) -> str:
    s = 10**digits
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN NULL ELSE "
        f"sign(({num}) * ({den})) * ((abs(CAST({num} AS HUGEINT)) * {2 * s} + abs(CAST({den} AS HUGEINT))) "
        f"// (2 * abs(CAST({den} AS HUGEINT)))) / {float(s)} END)"
    )


MARTS = f"""
mart_year_make AS (
    SELECT model_year, make, ev_type, registration_count,
           avg_range_miles,
           {_ratio("100 * registration_count", "sum(registration_count) OVER (PARTITION BY model_year)", 2)} AS pct_of_year
    FROM (
        SELECT model_year, make, ev_type, CAST(count(*) AS BIGINT) AS registration_count,
               {_ratio("sum(CASE WHEN range_is_researched AND electric_range IS NOT NULL THEN electric_range END)",
                       "count(CASE WHEN range_is_researched AND electric_range IS NOT NULL THEN 1 END)", 1)} AS avg_range_miles
        FROM star GROUP BY model_year, make, ev_type
    )
),
mart_county_adoption AS (
    SELECT county, CAST(count(*) AS BIGINT) AS registration_count,
           CAST(count(DISTINCT make) AS BIGINT) AS unique_makes,
           CAST(count(DISTINCT model) AS BIGINT) AS unique_models,
           min(model_year) AS earliest_year, max(model_year) AS latest_year,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS county_rank
    FROM star GROUP BY county
),
mart_type_share AS (
    SELECT county, ev_type, registration_count,
           {_ratio("100 * registration_count", "sum(registration_count) OVER (PARTITION BY county)", 2)} AS pct_of_county
    FROM (SELECT county, ev_type, CAST(count(*) AS BIGINT) AS registration_count FROM star GROUP BY county, ev_type)
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


_ALL = _with(FLAT, TYPED, SILVER, GOLD, MARTS)

SILVER_COLUMNS = (
    "dol_vehicle_id, vin_prefix, county, city, state, postal_code, model_year, make, model, ev_type, "
    "cafv_eligibility, electric_range, base_msrp, legislative_district, vehicle_location, electric_utility, "
    "census_tract, range_is_researched, is_wa_registration, ingested_at"
)

TOP_COUNTY = "(SELECT county FROM mart_county_adoption ORDER BY county_rank, county NULLS LAST LIMIT 1)"

METRIC_REPORT = """
report AS (
    SELECT measurement_time,
           metric_database || '.' || metric_schema || '.' || metric_name AS dmf_name,
           metric_name,
           table_schema || '.' || table_name AS target_table,
           array_to_string(column_names, ', ') AS columns_checked,
           value AS metric_value
    FROM dq_metric_log WHERE table_database = 'EVREG'
    ORDER BY measurement_time DESC, metric_name, columns_checked, target_table
    LIMIT 100
)"""

QUARANTINE = """
quarantine AS (
    SELECT CAST(count(*) AS BIGINT) AS bronze_rows,
           CAST(count(DISTINCT e->>21) AS BIGINT) AS distinct_ids
    FROM flat
)"""

LATEST_RUN = "(SELECT * FROM run_audit_log ORDER BY run_timestamp DESC NULLS LAST, audit_id DESC LIMIT 1)"

QUERIES = {
    "flatten_envelope": _with(FLAT)
    + " SELECT file_name, file_row_number, batch_id, ingested_at, position, CAST(e AS VARCHAR) AS row_json FROM flat",
    "positional_rows": _with(FLAT, TYPED) + " SELECT * FROM typed",
    "silver_registrations": _with(FLAT, TYPED, SILVER) + " SELECT * FROM silver",
    "quarantine_count": _with(FLAT, QUARANTINE)
    + " SELECT bronze_rows, distinct_ids, bronze_rows - distinct_ids AS quarantine_count FROM quarantine",
    "layer_counts": _ALL
    + " SELECT 'BRONZE' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM flat"
    " UNION ALL SELECT 'SILVER', CAST(count(*) AS BIGINT) FROM silver"
    " UNION ALL SELECT 'GOLD_FACT', CAST(count(*) AS BIGINT) FROM fact",
    "fact_registration": _ALL + " SELECT * FROM fact",
    "dim_vehicle": _ALL + " SELECT * FROM dim_vehicle",
    "dim_location": _ALL + " SELECT * FROM dim_location",
    "dim_utility": _ALL + " SELECT * FROM dim_utility",
    "mart_year_make": _ALL + " SELECT * FROM mart_year_make",
    "mart_county_adoption": _ALL + " SELECT * FROM mart_county_adoption",
    "mart_type_share": _ALL + " SELECT * FROM mart_type_share",
    "gold_refresh": _ALL
    + " SELECT 'fact_registration' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM fact"
    " UNION ALL SELECT 'dim_vehicle', CAST(count(*) AS BIGINT) FROM dim_vehicle"
    " UNION ALL SELECT 'dim_location', CAST(count(*) AS BIGINT) FROM dim_location"
    " UNION ALL SELECT 'dim_utility', CAST(count(*) AS BIGINT) FROM dim_utility"
    " UNION ALL SELECT 'mart_year_make', CAST(count(*) AS BIGINT) FROM mart_year_make"
    " UNION ALL SELECT 'mart_county_adoption', CAST(count(*) AS BIGINT) FROM mart_county_adoption"
    " UNION ALL SELECT 'mart_type_share', CAST(count(*) AS BIGINT) FROM mart_type_share",
    "registrations_by_year": _ALL
    + " SELECT model_year, CAST(count(registration_key) AS BIGINT) AS registrations FROM star GROUP BY model_year",
    "yoy_growth": _ALL
    + ", y AS (SELECT model_year, CAST(count(registration_key) AS BIGINT) AS registrations FROM star GROUP BY model_year),"
    " g AS (SELECT model_year, registrations,"
    " lag(registrations) OVER (ORDER BY model_year NULLS LAST) AS prev_year_registrations FROM y)"
    " SELECT model_year, registrations, prev_year_registrations, "
    + _ratio("100 * (registrations - prev_year_registrations)", "prev_year_registrations", 1)
    + " AS yoy_growth_pct FROM g ORDER BY model_year NULLS LAST",
    "top_counties": _ALL
    + " SELECT county, CAST(count(registration_key) AS BIGINT) AS registrations FROM star GROUP BY county"
    " ORDER BY registrations DESC, county NULLS LAST LIMIT 20",
    "type_breakdown": _ALL
    + " SELECT ev_type, CAST(count(registration_key) AS BIGINT) AS registrations FROM star GROUP BY ev_type",
    "make_by_county": _ALL
    + " SELECT county, CAST(count(*) AS BIGINT) AS total,"
    " CAST(count(CASE WHEN make = 'TESLA' THEN 1 END) AS BIGINT) AS make_count"
    " FROM star GROUP BY county HAVING count(*) >= 10",
    "cafv_breakdown": _ALL
    + " SELECT cafv_eligibility, CAST(count(*) AS BIGINT) AS cnt FROM star GROUP BY cafv_eligibility",
    "cafv_share": _ALL
    + ", c AS (SELECT cafv_eligibility, CAST(count(*) AS BIGINT) AS cnt FROM star GROUP BY cafv_eligibility)"
    " SELECT cafv_eligibility, cnt, " + _ratio("100 * cnt", "sum(cnt) OVER ()", 1) + " AS pct FROM c",
    "avg_range_by_year": _ALL
    + " SELECT model_year, CAST(count(*) AS BIGINT) AS vehicles, "
    + _ratio("sum(electric_range)", "count(electric_range)", 1)
    + " AS avg_range FROM star WHERE range_is_researched GROUP BY model_year",
    "model_key_violations": _ALL
    + " SELECT 'dim_vehicle.vehicle_key' AS check_name,"
    " CAST(count(*) - count(DISTINCT vehicle_key) AS BIGINT) AS violations FROM dim_vehicle"
    " UNION ALL SELECT 'dim_location.location_key', CAST(count(*) - count(DISTINCT location_key) AS BIGINT)"
    " FROM dim_location"
    " UNION ALL SELECT 'fact.registration_key', CAST(count(*) - count(DISTINCT registration_key) AS BIGINT) FROM fact"
    " UNION ALL SELECT 'fact_to_vehicle', CAST(count(*) AS BIGINT) FROM fact f"
    " WHERE NOT EXISTS (SELECT 1 FROM dim_vehicle v WHERE v.vehicle_key = f.vehicle_key)"
    " UNION ALL SELECT 'fact_to_location', CAST(count(*) AS BIGINT) FROM fact f"
    " WHERE NOT EXISTS (SELECT 1 FROM dim_location l WHERE l.location_key = f.location_key)",
    "headline_kpis": _ALL
    + " SELECT CAST(coalesce((SELECT sum(registration_count) FROM mart_county_adoption), 0) AS BIGINT)"
    " AS total_registrations,"
    " (SELECT CAST(count(*) AS BIGINT) FROM mart_county_adoption) AS county_rows,"
    " (SELECT CAST(count(DISTINCT make) AS BIGINT) FROM mart_year_make) AS distinct_makes,"
    " CASE WHEN (SELECT count(*) FROM mart_county_adoption) = 0 THEN 'N/A' ELSE " + TOP_COUNTY + " END AS top_county",
    "top_makes": _ALL
    + " SELECT make, CAST(sum(registration_count) AS BIGINT) AS registrations FROM mart_year_make"
    " WHERE make IS NOT NULL GROUP BY make ORDER BY registrations DESC, make LIMIT 15",
    "county_drilldown": _ALL
    + " SELECT t.ev_type, t.registration_count, c.registration_count AS county_total"
    " FROM mart_type_share t JOIN mart_county_adoption c ON t.county = c.county"
    " WHERE t.county = " + TOP_COUNTY + " ORDER BY t.registration_count DESC, t.ev_type NULLS LAST LIMIT 15",
    "make_summary": _ALL
    + " SELECT make, CAST(sum(registration_count) AS BIGINT) AS registrations, avg(avg_range_miles) AS avg_range"
    " FROM mart_year_make WHERE make IS NOT NULL GROUP BY make",
    "bev_share": _ALL
    + ", b AS (SELECT CAST(coalesce(sum(CASE WHEN ev_type LIKE '%BEV%' THEN registration_count END), 0) AS BIGINT)"
    " AS bev_total, CAST(coalesce(sum(CASE WHEN ev_type LIKE '%PHEV%' THEN registration_count END), 0) AS BIGINT)"
    " AS phev_total FROM mart_year_make)"
    " SELECT bev_total, phev_total, " + _ratio("100 * bev_total", "bev_total + phev_total", 1) + " AS bev_pct FROM b",
    "range_coverage": _ALL
    + ", r AS (SELECT CAST(coalesce(sum(CASE WHEN avg_range_miles > 0 THEN registration_count END), 0) AS BIGINT)"
    " AS included, CAST(coalesce(sum(CASE WHEN avg_range_miles IS NULL OR avg_range_miles = 0"
    " THEN registration_count END), 0) AS BIGINT) AS excluded FROM mart_year_make)"
    " SELECT included, excluded, coalesce(" + _ratio("100 * excluded", "excluded + included", 1)
    + ", 0.0) AS exclusion_pct FROM r",
    "weighted_range_by_year": _ALL
    + " SELECT model_year, "
    + _ratio("sum(CAST(round(avg_range_miles * 10) AS BIGINT) * registration_count)", "10 * sum(registration_count)", 1)
    + " AS weighted_range FROM mart_year_make WHERE avg_range_miles > 0 AND model_year IS NOT NULL"
    " GROUP BY model_year",
    "county_list": _ALL + " SELECT DISTINCT county FROM mart_type_share WHERE county IS NOT NULL ORDER BY county",
    "null_counts": _with(FLAT, TYPED, SILVER)
    + " SELECT CAST(count(*) FILTER (WHERE dol_vehicle_id IS NULL) AS BIGINT) AS null_vehicle_id,"
    " CAST(count(*) FILTER (WHERE make IS NULL) AS BIGINT) AS null_make,"
    " CAST(count(*) FILTER (WHERE county IS NULL) AS BIGINT) AS null_county FROM silver",
    "duplicate_id_count": _with(FLAT, TYPED, SILVER)
    + " SELECT CAST(count(dol_vehicle_id) - count(DISTINCT dol_vehicle_id) AS BIGINT) AS duplicate_count FROM silver",
    "row_counts": _ALL
    + " SELECT 'REGISTRATIONS' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM silver"
    " UNION ALL SELECT 'FACT_REGISTRATION', CAST(count(*) AS BIGINT) FROM fact",
    "freshness_seconds": _with(FLAT, TYPED, SILVER)
    + " SELECT max(ingested_at) AS newest_ingested_at,"
    " CAST(trunc(epoch(" + AS_OF + ") - epoch(max(ingested_at))) AS BIGINT) AS freshness_seconds FROM silver",
    "invalid_range_count": _with(FLAT, TYPED, SILVER)
    + " SELECT CAST(count(*) FILTER (WHERE range_is_researched AND electric_range <= 0) AS BIGINT)"
    " AS invalid_range_count FROM silver",
    "invalid_model_year_count": _with(FLAT, TYPED, SILVER)
    + " SELECT CAST(count(*) FILTER (WHERE model_year < 1990 OR model_year > year(" + AS_OF + ") + 2) AS BIGINT)"
    " AS invalid_model_year_count FROM silver",
    "orphan_fact_count": _ALL
    + " SELECT CAST(count(*) AS BIGINT) AS orphan_count FROM fact WHERE vehicle_key NOT IN"
    " (SELECT vehicle_key FROM dim_vehicle)",
    "freshness_history": "SELECT measurement_time, value AS staleness_seconds,"
    " CASE WHEN value > 3600 THEN 'STALE (>60 min)' ELSE 'FRESH' END AS status FROM dq_metric_log"
    " WHERE metric_name = 'FRESHNESS' AND table_name = 'REGISTRATIONS' ORDER BY measurement_time DESC",
    "metric_report": _with(METRIC_REPORT) + " SELECT * FROM report",
    "failing_metrics": _with(METRIC_REPORT)
    + " SELECT *, CAST(count(*) OVER () AS BIGINT) AS failing_total FROM report WHERE metric_value > 0",
    "metric_totals": _with(METRIC_REPORT)
    + " SELECT metric_name, CAST(sum(metric_value) AS BIGINT) AS total_value FROM report GROUP BY metric_name",
    "reconcile_run": _with(FLAT, TYPED, SILVER, GOLD, QUARANTINE)
    + ", c AS (SELECT q.bronze_rows, q.distinct_ids, (SELECT count(*) FROM silver) AS s,"
    " (SELECT count(*) FROM fact) AS f FROM quarantine q)"
    " SELECT CAST(coalesce((SELECT max(audit_id) FROM run_audit_log), 0) + 1 AS BIGINT) AS audit_id,"
    " 'batch_20240401_063000' AS batch_id, " + AS_OF + " AS run_timestamp,"
    " bronze_rows AS bronze_row_count, CAST(s AS BIGINT) AS silver_row_count,"
    " bronze_rows - distinct_ids AS quarantine_count, CAST(f AS BIGINT) AS gold_fact_count,"
    " distinct_ids AS bronze_minus_dupes, distinct_ids = s AS reconcile_bronze_silver,"
    " s = f AS reconcile_silver_fact,"
    " CASE WHEN distinct_ids = s AND s = f THEN 'PASS' WHEN distinct_ids <> s AND s <> f THEN 'FAIL'"
    " ELSE 'WARN' END AS overall_status,"
    " CASE WHEN distinct_ids = s AND s = f THEN 'Each vehicle id has one row in silver and one in the fact table.'"
    " ELSE concat_ws('; ',"
    " CASE WHEN distinct_ids <> s THEN 'vehicle ids in bronze minus rows in silver: ' || CAST(distinct_ids - s AS VARCHAR) END,"
    " CASE WHEN s <> f THEN 'rows in silver minus rows in the fact table: ' || CAST(s - f AS VARCHAR) END) END AS notes"
    " FROM c",
    "failure_alert": "SELECT " + AS_OF + " AS alert_time, CAST(count(*) AS BIGINT) AS run_count,"
    " string_agg(CASE WHEN notes IS NOT NULL THEN overall_status || ' — ' || notes END, chr(10)"
    " ORDER BY run_timestamp, audit_id) AS details FROM run_audit_log"
    " WHERE overall_status IN ('FAIL', 'WARN') AND run_timestamp > " + AS_OF + " - INTERVAL 1 HOUR"
    " HAVING count(*) > 0",
    "run_summary": "SELECT strftime(" + AS_OF + ", '%Y-%m-%d %H:%M') AS subject_time, overall_status,"
    " bronze_row_count, silver_row_count, quarantine_count, gold_fact_count, coalesce(notes, 'N/A') AS notes"
    " FROM " + LATEST_RUN,
    "reconciliation_history": "SELECT audit_id, batch_id, run_timestamp, bronze_row_count, silver_row_count,"
    " quarantine_count, gold_fact_count, reconcile_bronze_silver, reconcile_silver_fact, overall_status, notes"
    " FROM run_audit_log ORDER BY run_timestamp DESC NULLS LAST, audit_id DESC LIMIT 50",
    "system_health": _ALL
    + ", latest AS (SELECT overall_status FROM " + LATEST_RUN + " x)"
    " SELECT (SELECT CAST(count(*) AS BIGINT) FROM flat) AS bronze_rows,"
    " (SELECT CAST(count(*) AS BIGINT) FROM silver) AS silver_rows,"
    " (SELECT CAST(count(*) AS BIGINT) FROM fact) AS gold_fact_rows,"
    " CASE WHEN (SELECT count(*) FROM run_audit_log) = 0 THEN 'NO RUNS'"
    " ELSE (SELECT overall_status FROM latest) END AS latest_status,"
    " CASE WHEN (SELECT count(*) FROM run_audit_log) > 0 AND (SELECT overall_status FROM latest) = 'PASS'"
    " THEN 'PASS' ELSE 'ISSUE' END AS status_flag",
    "refresh_status": "SELECT table_name AS name, schema_name,"
    " arg_max(target_lag, refresh_start) AS target_lag, arg_max(refresh_mode, refresh_start) AS refresh_mode,"
    " arg_max(scheduling_state, refresh_start) AS scheduling_state,"
    " max(data_timestamp) FILTER (WHERE state = 'SUCCEEDED') AS data_timestamp"
    " FROM refresh_log GROUP BY table_name, schema_name",
    "snapshot_export": _ALL
    + " SELECT 'agg_registrations_by_year_make' AS table_name, 'v1' AS version,"
    " CAST(count(*) AS BIGINT) AS row_count FROM mart_year_make"
    " UNION ALL SELECT 'agg_adoption_by_county', 'v1', CAST(count(*) AS BIGINT) FROM mart_county_adoption"
    " UNION ALL SELECT 'agg_ev_type_share_by_county', 'v1', CAST(count(*) AS BIGINT) FROM mart_type_share",
    "snapshot_read": _ALL + " SELECT * FROM mart_county_adoption",
    "register_external_snapshot": _ALL + " SELECT * FROM mart_county_adoption",
    "export_top_counties": _ALL
    + " SELECT * FROM mart_county_adoption ORDER BY county_rank, county NULLS LAST LIMIT 10",
    "export_county_mix": _ALL + " SELECT * FROM mart_type_share WHERE county = " + TOP_COUNTY,
    "publish_views": _ALL
    + " SELECT 'sv_agg_registrations_by_year_make' AS view_name, CAST(count(*) AS BIGINT) AS row_count"
    " FROM mart_year_make"
    " UNION ALL SELECT 'sv_agg_adoption_by_county', CAST(count(*) AS BIGINT) FROM mart_county_adoption"
    " UNION ALL SELECT 'sv_agg_ev_type_share_by_county', CAST(count(*) AS BIGINT) FROM mart_type_share",
    "stage_list": "SELECT file_path AS path, file_size AS size, modified_at FROM stage_files",
}


# New documents of the landing folder: .json files whose path is not in bronze yet,
# split into non-blank lines, numbered from 1 within each file.
NEW_DOCS = """
lines AS (
    SELECT file_path, unnest(string_split(content, chr(10))) AS line,
           generate_subscripts(string_split(content, chr(10)), 1) AS idx
    FROM stage_files
    WHERE file_path LIKE '%.json' AND file_path NOT IN (SELECT file_name FROM ev_raw)
),
new_docs AS (
    SELECT regexp_replace(line, '\r$', '') AS raw_record, file_path AS file_name,
           CAST(row_number() OVER (PARTITION BY file_path ORDER BY idx) AS BIGINT) AS file_row_number,
           """ + AS_OF + """ AS ingested_at, 'batch_20240401_063000' AS batch_id
    FROM lines WHERE NOT regexp_full_match(line, '\\s*')
),
bronze_all AS (SELECT * FROM ev_raw UNION ALL SELECT * FROM new_docs)"""

_RECONCILE_SELECT = QUERIES["reconcile_run"].split(_with(FLAT, TYPED, SILVER, GOLD, QUARANTINE), 1)[1]

QUERIES["superseded_rows"] = _with(FLAT, TYPED) + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id
        ORDER BY ingested_at DESC, file_name DESC, file_row_number DESC, position DESC) AS rn
    FROM typed
)
SELECT l.dol_vehicle_id, l.file_name, l.file_row_number, l.position, l.ingested_at,
       w.file_name AS winner_file_name, w.position AS winner_position
FROM ranked l JOIN ranked w ON l.dol_vehicle_id IS NOT DISTINCT FROM w.dol_vehicle_id AND w.rn = 1
WHERE l.rn > 1"""

QUERIES["bronze_ingest"] = _with(NEW_DOCS) + " SELECT * FROM new_docs"

QUERIES["stage_preview"] = """
WITH first_file AS (SELECT min(file_path) AS p FROM stage_files WHERE file_path LIKE '%.json'),
lines AS (
    SELECT unnest(string_split(content, chr(10))) AS line, generate_subscripts(string_split(content, chr(10)), 1) AS idx
    FROM stage_files WHERE file_path = (SELECT p FROM first_file)
),
docs AS (
    SELECT CAST(row_number() OVER (ORDER BY idx) AS BIGINT) AS file_row_number,
           regexp_replace(line, '\r$', '') AS raw_record
    FROM lines WHERE NOT regexp_full_match(line, '\\s*')
)
SELECT * FROM docs WHERE file_row_number <= 5"""

QUERIES["daily_run"] = (
    _with(NEW_DOCS, FLAT.replace("FROM ev_raw", "FROM bronze_all"), TYPED, SILVER, GOLD, QUARANTINE)
    + _RECONCILE_SELECT.replace("coalesce((SELECT max(audit_id) FROM run_audit_log), 0) + 1", "1")
)

QUERIES["silver_stream_upsert"] = QUERIES["silver_registrations"]

_CHECKS = """
checks AS (
    SELECT
        CAST(count(*) FILTER (WHERE dol_vehicle_id IS NULL) AS BIGINT) AS null_id,
        CAST(count(*) FILTER (WHERE make IS NULL) AS BIGINT) AS null_make,
        CAST(count(*) FILTER (WHERE county IS NULL) AS BIGINT) AS null_county,
        CAST(count(dol_vehicle_id) - count(DISTINCT dol_vehicle_id) AS BIGINT) AS dups,
        CAST(count(*) AS BIGINT) AS n,
        CAST(trunc(epoch(""" + AS_OF + """) - epoch(max(ingested_at))) AS BIGINT) AS fresh,
        CAST(count(*) FILTER (WHERE range_is_researched AND electric_range <= 0) AS BIGINT) AS bad_range,
        CAST(count(*) FILTER (WHERE model_year < 1990 OR model_year > year(""" + AS_OF + """) + 2) AS BIGINT) AS bad_year,
        (SELECT CAST(count(*) AS BIGINT) FROM fact WHERE vehicle_key NOT IN (SELECT vehicle_key FROM dim_vehicle))
            AS orphans
    FROM silver
)"""

QUERIES["quality_metrics_run"] = _with(FLAT, TYPED, SILVER, GOLD, _CHECKS) + """
SELECT """ + AS_OF + """ AS measurement_time, m.metric_name, m.table_name, m.column_list, m.value
FROM checks, (VALUES (1)) AS one(x),
LATERAL (SELECT unnest([
    {'metric_name': 'NULL_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'DOL_VEHICLE_ID', 'value': null_id},
    {'metric_name': 'NULL_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'MAKE', 'value': null_make},
    {'metric_name': 'NULL_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'COUNTY', 'value': null_county},
    {'metric_name': 'DUPLICATE_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'DOL_VEHICLE_ID', 'value': dups},
    {'metric_name': 'ROW_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': '', 'value': n},
    {'metric_name': 'FRESHNESS', 'table_name': 'REGISTRATIONS', 'column_list': 'INGESTED_AT', 'value': fresh},
    {'metric_name': 'INVALID_RANGE_COUNT', 'table_name': 'REGISTRATIONS',
     'column_list': 'ELECTRIC_RANGE, RANGE_IS_RESEARCHED', 'value': bad_range},
    {'metric_name': 'INVALID_MODEL_YEAR_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'MODEL_YEAR',
     'value': bad_year},
    {'metric_name': 'ORPHAN_FACT_COUNT', 'table_name': 'FACT_REGISTRATION', 'column_list': 'VEHICLE_KEY',
     'value': orphans}
], max_depth := 2)) AS m"""

# Silver re-derived at every load time t from the rows loaded up to t, then measured.
QUERIES["metrics_on_change_stream"] = _with(FLAT, TYPED) + """,
times AS (SELECT DISTINCT ingested_at AS t FROM ev_raw),
upto AS (SELECT times.t, typed.* FROM times JOIN typed ON typed.ingested_at <= times.t),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY t, dol_vehicle_id
        ORDER BY ingested_at DESC, file_name DESC, file_row_number DESC, position DESC) AS rn
    FROM upto
),
s AS (SELECT * FROM ranked WHERE rn = 1),
per_t AS (
    SELECT times.t,
        CAST(count(s.t) FILTER (WHERE s.dol_vehicle_id IS NULL) AS BIGINT) AS null_id,
        CAST(count(s.t) FILTER (WHERE s.make IS NULL) AS BIGINT) AS null_make,
        CAST(count(s.t) FILTER (WHERE s.county IS NULL) AS BIGINT) AS null_county,
        CAST(count(s.dol_vehicle_id) - count(DISTINCT s.dol_vehicle_id) AS BIGINT) AS dups,
        CAST(count(s.t) AS BIGINT) AS n,
        CAST(trunc(epoch(times.t) - epoch(max(s.ingested_at))) AS BIGINT) AS fresh,
        CAST(count(s.t) FILTER (WHERE s.range_is_researched AND s.electric_range <= 0) AS BIGINT) AS bad_range,
        CAST(count(s.t) FILTER (WHERE s.model_year < 1990 OR s.model_year > year(times.t) + 2) AS BIGINT) AS bad_year
    FROM times LEFT JOIN s ON s.t = times.t
    GROUP BY times.t
)
SELECT t AS measurement_time, m.metric_name, m.table_name, m.column_list, m.value
FROM per_t, LATERAL (SELECT unnest([
    {'metric_name': 'NULL_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'DOL_VEHICLE_ID', 'value': null_id},
    {'metric_name': 'NULL_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'MAKE', 'value': null_make},
    {'metric_name': 'NULL_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'COUNTY', 'value': null_county},
    {'metric_name': 'DUPLICATE_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'DOL_VEHICLE_ID', 'value': dups},
    {'metric_name': 'ROW_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': '', 'value': n},
    {'metric_name': 'FRESHNESS', 'table_name': 'REGISTRATIONS', 'column_list': 'INGESTED_AT', 'value': fresh},
    {'metric_name': 'INVALID_RANGE_COUNT', 'table_name': 'REGISTRATIONS',
     'column_list': 'ELECTRIC_RANGE, RANGE_IS_RESEARCHED', 'value': bad_range},
    {'metric_name': 'INVALID_MODEL_YEAR_COUNT', 'table_name': 'REGISTRATIONS', 'column_list': 'MODEL_YEAR',
     'value': bad_year},
    {'metric_name': 'ORPHAN_FACT_COUNT', 'table_name': 'FACT_REGISTRATION', 'column_list': 'VEHICLE_KEY',
     'value': CAST(0 AS BIGINT)}
], max_depth := 2)) AS m"""

QUERIES["utility_breakdown"] = _ALL + """
SELECT u.electric_utility, CAST(count(f.registration_key) AS BIGINT) AS registrations, CAST(count(*) AS BIGINT) AS rows
FROM fact f
JOIN dim_location l ON f.location_key = l.location_key
JOIN dim_utility u ON f.utility_key = u.utility_key
WHERE l.is_wa_registration
GROUP BY u.electric_utility"""


# Each run against every refresh of the table that its failed check concerns.
QUERIES["mismatch_causes"] = """
WITH failed AS (
    SELECT audit_id, run_timestamp AS t, 'REGISTRATIONS' AS table_name, bronze_minus_dupes - silver_row_count AS gap
    FROM run_audit_log WHERE NOT reconcile_bronze_silver AND run_timestamp IS NOT NULL
    UNION ALL
    SELECT audit_id, run_timestamp, 'FACT_REGISTRATION', silver_row_count - gold_fact_count
    FROM run_audit_log WHERE NOT reconcile_silver_fact AND run_timestamp IS NOT NULL
),
known AS (
    SELECT f.audit_id, f.t, f.table_name, f.gap,
           coalesce(bool_or(r.refresh_start <= f.t AND f.t < r.refresh_end), false) AS refreshing,
           max(r.data_timestamp) FILTER (WHERE r.state = 'SUCCEEDED' AND r.refresh_end <= f.t) AS data_timestamp
    FROM failed f LEFT JOIN refresh_log r ON r.table_name = f.table_name AND r.refresh_end IS NOT NULL
    GROUP BY ALL
)
SELECT audit_id, t AS run_timestamp, table_name, gap, refreshing, data_timestamp,
       refreshing OR data_timestamp IS NULL OR t - data_timestamp > INTERVAL 10 MINUTE AS explained
FROM known"""

_STATE = [
    "vin_prefix", "county", "city", "state", "postal_code", "model_year", "make", "model", "ev_type", "cafv_eligibility", "electric_range",
    "base_msrp", "legislative_district", "vehicle_location", "electric_utility", "census_tract", "range_is_researched", "is_wa_registration",
]
_UPDATED = TYPED.replace("e->>21 AS dol_vehicle_id", "e->>21 AS dol_vehicle_id, e->>5 AS updated_text")
_NEWEST = "ingested_at DESC, file_name DESC, file_row_number DESC, position DESC"

QUERIES["stale_overwrites"] = _with(FLAT, _UPDATED) + f""",
dated AS (
    SELECT *, CASE WHEN regexp_full_match(updated_text, '-?[0-9]+') THEN TRY_CAST(updated_text AS BIGINT) END AS updated
    FROM typed WHERE dol_vehicle_id IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY {_NEWEST}) AS nth_newest,
           row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY updated DESC NULLS LAST, {_NEWEST}) AS nth_freshest
    FROM dated
)
SELECT c.dol_vehicle_id, make_timestamp(c.updated * 1000000) AS current_updated_at, make_timestamp(f.updated * 1000000) AS fresh_updated_at,
       c.file_name AS current_file_name, f.file_name AS fresh_file_name,
       concat_ws(', ', {", ".join(f"CASE WHEN c.{x} IS DISTINCT FROM f.{x} THEN '{x}' END" for x in _STATE)}) AS changed_columns
FROM numbered c JOIN numbered f USING (dol_vehicle_id)
WHERE c.nth_newest = 1 AND f.nth_freshest = 1 AND c.updated < f.updated"""

QUERIES["model_requests"] = _ALL + """,
every_star AS (
    SELECT f.registration_key, f.dol_vehicle_id, f.vin_prefix, f.utility_key, v.make, v.model_year, l.county, l.is_wa_registration AS wa
    FROM fact f JOIN dim_vehicle v ON f.vehicle_key = v.vehicle_key JOIN dim_location l ON f.location_key = l.location_key
)
SELECT 1 AS request_no, utility_key AS group_1, make AS group_2, true AS answered, count(registration_key) AS registrations
FROM every_star WHERE wa GROUP BY ALL
UNION ALL SELECT 2, vin_prefix, NULL, true, count(registration_key) FROM every_star WHERE wa GROUP BY ALL
UNION ALL SELECT 3, registration_key, county, true, count(registration_key) FROM every_star
    WHERE dol_vehicle_id = (SELECT min(dol_vehicle_id) FROM silver) GROUP BY ALL
UNION ALL SELECT 4, CAST(model_year AS VARCHAR), NULL, true, count(registration_key) FROM every_star GROUP BY ALL
UNION ALL SELECT 5, NULL, NULL, false, NULL"""

QUERIES["cross_table_metrics"] = _ALL + f""",
older AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY dol_vehicle_id ORDER BY {_NEWEST}) AS nth
    FROM typed WHERE ingested_at <= TIMESTAMP '2024-03-24 12:00:00'
) WHERE nth = 1),
old_vehicles AS (
    SELECT DISTINCT make, model, model_year, ev_type, cafv_eligibility,
           md5(coalesce(make, '') || '|' || coalesce(model, '') || '|' || coalesce(CAST(model_year AS VARCHAR), '')
               || '|' || coalesce(ev_type, '') || '|' || coalesce(cafv_eligibility, '')) AS vehicle_key
    FROM older
),
old_locations AS (
    SELECT DISTINCT md5(coalesce(county, '') || '|' || coalesce(city, '') || '|' || coalesce(state, '') || '|'
               || coalesce(postal_code, '')) AS location_key
    FROM older
)
SELECT TIMESTAMP '2024-04-01 06:30:00' AS measurement_time, 'ORPHAN_FACT_COUNT' AS metric_name, 'FACT_REGISTRATION' AS table_name,
       'VEHICLE_KEY' AS column_list, count(*) AS value FROM fact WHERE vehicle_key NOT IN (SELECT vehicle_key FROM old_vehicles)
UNION ALL SELECT TIMESTAMP '2024-04-01 06:30:00', 'ORPHAN_FACT_COUNT', 'FACT_REGISTRATION', 'LOCATION_KEY', count(*)
    FROM fact WHERE location_key NOT IN (SELECT location_key FROM old_locations)
UNION ALL SELECT TIMESTAMP '2024-04-01 06:30:00', 'UNUSED_KEY_COUNT', 'DIM_VEHICLE', 'VEHICLE_KEY', count(*)
    FROM old_vehicles WHERE vehicle_key NOT IN (SELECT vehicle_key FROM fact)"""


QUERIES["incident_stream"] = """
WITH runs AS (
    SELECT *, count(CASE WHEN overall_status = 'PASS' THEN 1 END)
              OVER (ORDER BY run_timestamp, audit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS passes
    FROM run_audit_log WHERE run_timestamp IS NOT NULL AND overall_status IN ('PASS', 'WARN', 'FAIL')
),
series AS (
    SELECT passes, arg_min(audit_id, (run_timestamp, audit_id)) AS first_audit_id, min(run_timestamp) AS opened_at,
           count(*) AS run_count, min(overall_status) AS worst_status
    FROM runs WHERE overall_status <> 'PASS' GROUP BY passes
)
SELECT s.first_audit_id, s.opened_at, p.run_timestamp AS closed_at, s.run_count, s.worst_status
FROM series s LEFT JOIN runs p ON p.passes = s.passes + 1 AND p.overall_status = 'PASS'"""

QUERIES["quarantine_load"] = _with(NEW_DOCS) + """,
documents AS (SELECT file_name, file_row_number, CASE WHEN json_valid(raw_record) THEN raw_record END AS doc FROM bronze_all),
elements AS (
    SELECT file_name, file_row_number, CAST(generate_subscripts(els, 1) - 1 AS INTEGER) AS position, unnest(els) AS e
    FROM (SELECT *, CASE WHEN json_type(doc, '$.data') = 'ARRAY' THEN json_extract(doc, '$.data[*]') END AS els FROM documents)
),
judged AS (
    SELECT file_name, file_row_number, position,
           CASE WHEN json_type(e) <> 'ARRAY' THEN 'ROW'
                WHEN e->>21 IS NULL THEN 'ID'
                WHEN (e->>13 IS NOT NULL AND (NOT regexp_full_match(e->>13, '-?[0-9]+') OR TRY_CAST(e->>13 AS INTEGER) IS NULL))
                  OR (e->>18 IS NOT NULL AND (NOT regexp_full_match(e->>18, '-?[0-9]+') OR TRY_CAST(e->>18 AS INTEGER) IS NULL))
                  OR (e->>19 IS NOT NULL AND (NOT regexp_full_match(e->>19, '-?[0-9]+') OR TRY_CAST(e->>19 AS BIGINT) IS NULL))
                  OR (e->>20 IS NOT NULL AND (NOT regexp_full_match(e->>20, '-?[0-9]+') OR TRY_CAST(e->>20 AS INTEGER) IS NULL))
                THEN 'NUMBER' END AS reason
    FROM elements
)
SELECT * FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, file_row_number, NULL, 'DOCUMENT' FROM documents
WHERE doc IS NULL OR json_type(doc) <> 'OBJECT' OR coalesce(json_type(doc, '$.data'), 'NULL') NOT IN ('ARRAY', 'NULL')"""


def _renamed(sql: str, **names: str) -> str:
    """``sql`` with other names for its tables."""
    for old, new in names.items():
        sql = re.sub(rf"\b{old}\b", new, sql)
    return sql


_NOW = _renamed(NEW_DOCS.replace("NOT IN (SELECT file_name", "IN (SELECT file_name"), new_docs="landed_docs")
QUERIES["redelivered_files"] = _with(_NOW) + """,
known AS (
    SELECT file_name, file_row_number, raw_record FROM ev_raw
    WHERE file_name IN (SELECT file_path FROM stage_files WHERE file_path LIKE '%.json')
),
landed AS (SELECT file_name, file_row_number, raw_record FROM landed_docs),
replaced AS (
    SELECT file_name FROM (SELECT * FROM known EXCEPT SELECT * FROM landed)
    UNION SELECT file_name FROM (SELECT * FROM landed EXCEPT SELECT * FROM known)
),
corrected AS (
    SELECT * FROM ev_raw WHERE file_name NOT IN (SELECT file_name FROM replaced)
    UNION ALL SELECT * FROM landed_docs WHERE file_name IN (SELECT file_name FROM replaced)
),""" + ",".join([FLAT, TYPED, SILVER]) + "," + _renamed(
    ",".join([FLAT, TYPED, SILVER]), ev_raw="corrected", flat="flat_after", typed="typed_after", ranked="ranked_after", silver="silver_after"
) + f""",
touched AS (
    SELECT dol_vehicle_id FROM typed WHERE file_name IN (SELECT file_name FROM replaced)
    UNION SELECT dol_vehicle_id FROM typed_after WHERE file_name IN (SELECT file_name FROM replaced)
)
SELECT t.dol_vehicle_id, CASE WHEN b.ingested_at IS NULL THEN 'ADDED' WHEN a.ingested_at IS NULL THEN 'REMOVED'
    WHEN {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _STATE)} THEN 'CHANGED' ELSE 'UNCHANGED' END AS change
FROM touched t LEFT JOIN silver b ON t.dol_vehicle_id IS NOT DISTINCT FROM b.dol_vehicle_id
LEFT JOIN silver_after a ON t.dol_vehicle_id IS NOT DISTINCT FROM a.dol_vehicle_id"""
