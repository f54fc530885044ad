"""voltstack: a PySpark lakehouse for vehicle-registration extracts.

Raw JSON extracts land in a folder, are loaded into a bronze table, flattened and
deduplicated into a typed silver table, modelled into a star schema with aggregate
marts, measured for data quality, reconciled layer against layer, and served through
a small semantic model, dashboard figures and versioned open-format snapshots.

Sub-packages:

* ``functions``  - column expressions (text cleaning, hash keys, rounding, time formats)
* ``operators``  - generic DataFrame operators (dedup, windows, joins, top-k, aggregates)
* ``sources``    - landing folder, bronze ingest, versioned table store, snapshots, views
* ``plans``      - the data products: silver, gold, marts, quality, audit, semantic, insights
* ``streaming``  - Structured Streaming jobs for incremental ingest, upsert and metrics
"""

DEFAULT_AS_OF = "2024-04-01 06:30:00"
