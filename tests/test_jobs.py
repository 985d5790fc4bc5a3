"""Whole jobs: tables written and registered, runs published only when complete."""

import uuid

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from dongflow.plans import jobs
from dongflow.plans.layers import LAYER_TABLES
from dongflow.sources import runs, storage


def fresh_root(spark, what):
    return f"{storage.session_work_dir(spark)}/test-jobs/{what}-{uuid.uuid4().hex[:8]}"


def test_jobs_write_publish_and_read_back(spark):
    folder = data_dir("sf0.001")
    prep = fresh_root(spark, "prep")
    counts = {r.table_name: r.rows for r in jobs.preprocess_marts(spark, folder, prep).collect()}
    assert list(counts) == list(LAYER_TABLES)
    assert spark.table("analysis_mart_quarter").count() == counts["analysis_mart_quarter"]
    results_root = fresh_root(spark, "results")
    res = {r.result_name: r.rows for r in jobs.analysis_results(spark, jobs.stored_layers(spark, prep, folder), results_root).collect()}
    assert len(res) == 13 and res["top_conversion_score"] >= 1
    export = {r.output_name: r.rows for r in jobs.evidence_export(spark, results_root, fresh_root(spark, "export")).collect()}
    assert export["labeled_evidence"] >= export["question_top_answers"] >= 1
    assert export["key_dong_service_mix"] == 9


def test_unfinished_run_is_not_visible(spark):
    folder = data_dir("sf0.001")
    prep = fresh_root(spark, "prep")
    jobs.preprocess_marts(spark, folder, prep)
    done = runs.latest_run(spark, prep)
    # A run that starts writing but never completes.
    run_id, run_dir = runs.start_run(spark, prep)
    spark.range(3).write.parquet(f"{run_dir}/analysis_mart_quarter")
    assert runs.latest_run(spark, prep) == done


def test_export_fails_on_missing_results(spark):
    with pytest.raises(FileNotFoundError):
        jobs.evidence_export(spark, fresh_root(spark, "nothing"), fresh_root(spark, "export"))


def test_single_file_is_sorted_by_its_task(spark):
    from dongflow.sources.results_csv import write_single_csv

    path = f"{fresh_root(spark, 'single')}/out.csv"
    rows = spark.range(200, numPartitions=7).selectExpr("cast(id % 10 as int) AS a", "cast(id as int) AS b")
    write_single_csv(rows.repartition(5), path, [F.desc("a"), "b"])
    lines = storage.read_text_file(spark, path).splitlines()
    expected = sorted(((i % 10, i) for i in range(200)), key=lambda r: (-r[0], r[1]))
    assert lines == ["a,b", *[f"{a},{b}" for a, b in expected]]


def test_failed_stage_is_recorded_and_raised(spark):
    from dongflow.plans.refresh import staged_refresh

    root = fresh_root(spark, "refresh")
    with pytest.raises(RuntimeError, match="refresh stopped"):
        staged_refresh(spark, f"{root}/no-feeds", root, stages=["mapping", "analysis", "export"])
    status = spark.read.parquet(runs.latest_run(spark, f"{root}/status")).collect()
    assert {r.stage: r.status for r in status} == {"mapping": "failed", "preparation": "skipped", "analysis": "not_run", "export": "not_run"}


def test_refresh_resumes_from_a_stage(spark):
    from dongflow.plans.refresh import staged_refresh

    folder, root = data_dir("sf0.001"), fresh_root(spark, "resumed")
    jobs.preprocess_marts(spark, folder, f"{root}/preparation")
    status = {r.stage: r.status for r in staged_refresh(spark, folder, root, start_from="analysis").collect()}
    assert status == {"mapping": "skipped", "preparation": "skipped", "analysis": "done", "export": "done"}
