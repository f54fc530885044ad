"""Structured Streaming jobs: file ingest, silver upsert, metrics on change, refresh of all layers, incidents."""

from voltstack.streaming.incidents import incident_stream
from voltstack.streaming.ingest import ingest_new_files_stream, landed_files, listed_files
from voltstack.streaming.metrics import metrics_on_change_stream
from voltstack.streaming.refresh import continuous_refresh
from voltstack.streaming.upsert import silver_stream_upsert

__all__ = ["continuous_refresh", "incident_stream", "ingest_new_files_stream", "landed_files", "listed_files", "metrics_on_change_stream", "silver_stream_upsert"]
