"""Staged refresh: mapping, preparation, analysis and export in order.

Each stage can be switched off, the run stops at the first failing stage, and
a later call can resume from any stage because stages only share published
runs on storage.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from dongflow.plans import jobs, stations
from dongflow.sources import runs
from dongflow.sources.feeds import Feeds

# Stages of a refresh, in run order.
STAGES = ("mapping", "preparation", "analysis", "export")


def staged_refresh(
    spark: SparkSession,
    feeds_folder: str,
    root: str,
    stages: Iterable[str] = STAGES,
    start_from: str | None = None,
) -> DataFrame:
    """Run the enabled stages in order; writes and returns one status row per stage.

    The mapping stage writes the reply-based station mapping and the polygon
    disagreement audit; later stages use the published runs of earlier ones.
    A failing stage is recorded as ``failed`` and the remaining stages as
    ``not_run``, in a new run under ``<root>/status``; then its error is raised, so
    that a scheduler sees the failure.
    """
    enabled = [s for s in STAGES if s in set(stages)]
    if start_from is not None:
        enabled = [s for s in enabled if STAGES.index(s) >= STAGES.index(start_from)]
    status: list[tuple[str, str, str]] = []
    failed = None
    for stage in STAGES:
        if stage not in enabled:
            status.append((stage, "skipped", ""))
            continue
        if failed is not None:
            status.append((stage, "not_run", ""))
            continue
        try:
            detail = _run_stage(spark, stage, feeds_folder, root)
            status.append((stage, "done", detail))
        except Exception as exc:  # the stage's error is reported, later stages do not run
            failed = exc
            status.append((stage, "failed", f"{type(exc).__name__}: {exc}"))
    run_id, run_dir = runs.start_run(spark, f"{root}/status")
    spark.createDataFrame(status, "stage string, status string, detail string").coalesce(1).write.parquet(run_dir)
    runs.complete_run(spark, f"{root}/status", run_id)
    if failed is not None:
        raise RuntimeError(f"refresh stopped; status of each stage in {run_dir}") from failed
    return spark.read.parquet(run_dir)


def _run_stage(spark: SparkSession, stage: str, feeds_folder: str, root: str) -> str:
    if stage == "mapping":
        f = Feeds(spark, feeds_folder)
        run_id, run_dir = runs.start_run(spark, f"{root}/mapping")
        mapping = stations.station_dong_mapping(f.station_list, f.geocode_replies)
        mapping.write.mode("errorifexists").parquet(f"{run_dir}/station_dong_mapping")
        audit = stations.mapping_disagreement_audit(
            spark.read.parquet(f"{run_dir}/station_dong_mapping"),
            stations.station_dong_by_shape(f.station_list, f.dong_shapes),
        )
        audit.write.mode("errorifexists").parquet(f"{run_dir}/mapping_disagreement_audit")
        runs.complete_run(spark, f"{root}/mapping", run_id)
        return run_dir
    if stage == "preparation":
        counts = jobs.preprocess_marts(spark, feeds_folder, f"{root}/preparation")
        return f"{counts.count()} tables"
    if stage == "analysis":
        layers = jobs.stored_layers(spark, f"{root}/preparation", feeds_folder)
        counts = jobs.analysis_results(spark, layers, f"{root}/analysis")
        return f"{counts.count()} results"
    if stage == "export":
        counts = jobs.evidence_export(spark, f"{root}/analysis", f"{root}/export")
        return f"{counts.count()} outputs"
    raise ValueError(f"unknown stage {stage!r}")
