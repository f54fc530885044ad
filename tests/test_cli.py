"""The daily command over a real landing folder of files."""

from __future__ import annotations

import os

from voltstack.__main__ import main
from voltstack.plans import daily, silver
from voltstack.sources import Warehouse


def test_daily_command_loads_files_and_reconciles(spark, sf0001, scratch):
    stage = spark.read.parquet(f"{sf0001}/stage_files.parquet").collect()
    landing = os.path.join(scratch, "landing")
    for r in stage:
        target = os.path.join(landing, r.file_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8") as fh:
            fh.write(r.content)
    root = os.path.join(scratch, "warehouse")
    assert main(["daily", "--landing", landing, "--warehouse", root, "--as-of", "2024-04-01 06:30:00"]) == 0
    wh = Warehouse(spark, root)
    json_files = {r.file_path for r in stage if r.file_path.endswith(".json") and r.content.strip()}
    assert {r.file_name for r in daily.bronze(wh).select("file_name").distinct().collect()} == json_files
    rebuilt = silver.silver_registrations(daily.bronze(wh))
    assert daily.current_silver(wh).exceptAll(rebuilt).count() == 0
    assert main(["daily", "--landing", landing, "--warehouse", root, "--as-of", "2024-04-01 07:30:00"]) == 0
    assert daily.audit_log(wh).count() == 2


def test_job_command_rejects_unknown_names():
    assert main(["job", "_warehouse", "--tables", "/nonexistent"]) == 1
