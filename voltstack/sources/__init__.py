"""Sources and sinks: the landing folder, bronze loads, the versioned table store,
open-format snapshots, external tables and consumer views."""

from voltstack.sources.bronze import BRONZE_SCHEMA, json_files, new_documents
from voltstack.sources.buckets import merged_buckets, read_buckets
from voltstack.sources.landing import STAGE_SCHEMA, read_landing, split_documents, stage_list, stage_preview
from voltstack.sources.snapshots import (
    follow_marts,
    publish_views,
    register_external,
    snapshot_changes,
    snapshot_export,
    snapshot_location,
    snapshot_read,
)
from voltstack.sources.store import Warehouse, default_root, shared_dir

__all__ = [
    "BRONZE_SCHEMA",
    "STAGE_SCHEMA",
    "Warehouse",
    "default_root",
    "follow_marts",
    "json_files",
    "merged_buckets",
    "new_documents",
    "publish_views",
    "read_buckets",
    "read_landing",
    "register_external",
    "shared_dir",
    "snapshot_changes",
    "snapshot_export",
    "snapshot_location",
    "snapshot_read",
    "split_documents",
    "stage_list",
    "stage_preview",
]
