"""Where intermediate results live: always the folder that driver and executors share."""

from __future__ import annotations

from voltstack.sources.store import run_folder, written

__all__ = ["run_folder", "written"]
