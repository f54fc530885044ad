"""Keep bronze, silver, gold and the published views current from newly landed files."""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark.sql import DataFrame

from voltstack.plans import daily
from voltstack.sources import Warehouse


def continuous_refresh(files: DataFrame, wh: Warehouse, checkpoint: str, as_of=None, every: str | None = None):
    """Load a stream of files (``file_path``, ``content``) into the tables of the daily job.

    Each micro-batch appends the documents of files that bronze lacks, merges them into
    silver together with any load that silver lacks, brings gold up to date, and measures the quality
    checks. Every step starts from what the tables hold, so after a stop a repeated
    micro-batch finishes what is missing and adds nothing twice; batch jobs and the stream
    skip each other's files. A finished micro-batch is not measured or logged again. Views over the marts follow. ``as_of`` is the load time
    (default: that of each micro-batch). The query ends when it has taken all files, or
    runs on with a trigger ``every`` so often. Returns the started query.
    """

    finished = f"refreshed_batches_{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}"

    def apply(batch: DataFrame, epoch: int) -> None:
        if wh.epoch_path("governance", finished, epoch) or not batch.take(1):
            return
        now = as_of or f"{datetime.now():%Y-%m-%d %H:%M:%S}"
        loaded = daily.ingest(wh, batch, daily.batch_name(wh.spark, now), now)
        current = daily.catch_up_silver(wh, loaded)
        daily.refresh_changed_gold(wh, now)
        daily.measure(wh, current, now)
        wh.write_epoch(wh.spark.range(1), "governance", finished, epoch)

    writer = files.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
