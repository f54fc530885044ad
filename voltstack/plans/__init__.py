"""The data products, each a function from DataFrames to a DataFrame.

* ``silver``     - flatten bronze envelopes, type positional fields, keep the newest row per vehicle
* ``gold``       - fact table, vehicle / location / utility dimensions, star rows, aggregate marts
* ``quality``    - data-quality metrics, the metric log and its reports
* ``audit``      - reconciliation of the layers, the audit log, alerts and run summaries
* ``semantic``   - the semantic model, its named queries and a request resolver
* ``insights``   - dashboard figures computed from the marts
* ``monitoring`` - refresh status of derived tables
* ``daily``      - the end-to-end daily job
* ``jobs``       - ready-to-run jobs over a folder of input tables
"""
