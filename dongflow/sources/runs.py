"""Publishing job output: each run writes a fresh folder, then marks it complete.

A run never touches earlier output. Its folder becomes visible only when its
completion marker is written after every table is in place, so readers never
see a half-written run; a stopped run is simply never marked. Readers take the
newest completed run.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

from dongflow.sources import storage

_MARKERS = "_completed"


def start_run(spark: SparkSession, job_root: str) -> tuple[str, str]:
    """A new (run_id, run folder) under ``job_root``; ids sort by start time."""
    run_id = f"{time.time_ns():020d}-{storage.new_run_id()}"
    return run_id, f"{job_root.rstrip('/')}/run={run_id}"


def complete_run(spark: SparkSession, job_root: str, run_id: str) -> None:
    storage.write_text_file(spark, f"{job_root.rstrip('/')}/{_MARKERS}/{run_id}", run_id)


def latest_run(spark: SparkSession, job_root: str) -> str:
    """Folder of the newest completed run under ``job_root``; error if there is none."""
    marker_dir = f"{job_root.rstrip('/')}/{_MARKERS}"
    if not storage.path_exists(spark, marker_dir):
        raise FileNotFoundError(f"no completed run under {job_root}")
    fs, p, _ = storage._fs_and_path(spark, marker_dir)
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    if not names:
        raise FileNotFoundError(f"no completed run under {job_root}")
    return f"{job_root.rstrip('/')}/run={names[-1]}"
