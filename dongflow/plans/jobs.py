"""The three whole jobs: preparation, analysis and export, and a staged runner.

Each job writes into a fresh run folder under its own root and publishes it
with a completion marker (see :mod:`dongflow.sources.runs`). Layers are
written one by one and read back before the next layer is built, which cuts
the lineage at every table and makes each stage restartable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.operators import label_position
from dongflow.plans import audits, evidence, marts, services, stations
from dongflow.plans.layers import LAYER_TABLES, Layers
from dongflow.plans.marts import METRICS
from dongflow.plans.results import RESULT_TABLES, Results, labeled_evidence_from
from dongflow.sources import runs, storage
from dongflow.sources.feeds import Feeds
from dongflow.sources.results_csv import read_result_csv, write_result_csv, write_single_csv


def _counts_frame(spark: SparkSession, name_col: str, counts: Sequence[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(list(counts), f"{name_col} string, rows bigint")


def _csv_rows(spark: SparkSession, path: str) -> int:
    """Data rows of a written headed CSV file or folder (header excluded)."""
    return spark.read.options(header="true", multiLine="true", escape='"').csv(path).count()


def register_tables(spark: SparkSession, run_dir: str, names: Sequence[str]) -> None:
    """Make each table of a run readable by name in the session catalog."""
    for name in names:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, path=f"{run_dir}/{name}", source="parquet")


def preprocess_marts(spark: SparkSession, feeds_folder: str, job_root: str) -> DataFrame:
    """Raw feeds -> 5 clean tables, the mapping, 2 bridges, 3 aggregates and 2 marts.

    Fails, writing no mart, when no station can be mapped. Returns one row
    per written table with its row count.
    """
    run_id, run_dir = runs.start_run(spark, job_root)
    feeds = Feeds(spark, feeds_folder)
    stored: dict[str, DataFrame] = {}
    counts = []
    for name in LAYER_TABLES:
        df = Layers(feeds, **stored).table(name)
        path = f"{run_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        back = spark.read.parquet(path)
        n = back.count()
        if name == "station_dong_mapping" and n == 0:
            raise RuntimeError("station_dong_mapping is empty; no mart is written")
        stored[name] = back
        counts.append((name, n))
    runs.complete_run(spark, job_root, run_id)
    register_tables(spark, run_dir, LAYER_TABLES)
    return _counts_frame(spark, "table_name", counts)


def stored_layers(spark: SparkSession, job_root: str, feeds_folder: str | None = None) -> Layers:
    """Layers backed by the newest completed preparation run."""
    run_dir = runs.latest_run(spark, job_root)
    tables = {name: spark.read.parquet(f"{run_dir}/{name}") for name in LAYER_TABLES}
    return Layers(Feeds(spark, feeds_folder), **tables)


def store_station_mapping(feeds: Feeds, mapping_root: str) -> None:
    """Write the station mapping, completed from the dong polygons, as a new run under ``mapping_root``."""
    by_reply = stations.stations_by_reply(feeds.station_list, feeds.geocode_replies)
    by_shape = stations.station_dong_by_shape(feeds.station_list, feeds.dong_shapes)
    run_id, run_dir = runs.start_run(feeds.spark, mapping_root)
    stations.completed_mapping(by_reply, by_shape).write.parquet(f"{run_dir}/station_dong_mapping")
    runs.complete_run(feeds.spark, mapping_root, run_id)


def repair_station_names(layers: Layers, job_root: str) -> DataFrame:
    """Complete the station bridge with stations that ridership only spells differently.

    Writes ``station_name_repair`` (every station without a dong and what became of it) and the
    completed ``station_dong_bridge`` to a new run under ``job_root``; returns the first as stored.
    """
    spark, bridge = layers.feeds.spark, layers.station_dong_bridge
    unmapped = audits.unmapped_inflow_audit(layers.clean_subway, bridge, layers.feeds.station_list)
    run_id, run_dir = runs.start_run(spark, job_root)
    stations.repaired_names(unmapped, bridge).write.parquet(f"{run_dir}/station_name_repair")
    repairs = spark.read.parquet(f"{run_dir}/station_name_repair")
    stations.completed_bridge(bridge, repairs).write.parquet(f"{run_dir}/station_dong_bridge")
    runs.complete_run(spark, job_root, run_id)
    return repairs


def store_day_type_mart(layers: Layers, job_root: str) -> DataFrame:
    """Write the mart of weekdays and weekends to a new run under ``job_root`` and return it as stored."""
    spark = layers.feeds.spark
    mart = marts.day_type_mart(layers.people_by_dong_time, layers.subway_by_dong_time, layers.feeds.market_sales, layers.market_dong_bridge)
    run_id, run_dir = runs.start_run(spark, job_root)
    mart.write.parquet(f"{run_dir}/day_type_mart")
    runs.complete_run(spark, job_root, run_id)
    return spark.read.parquet(f"{run_dir}/day_type_mart")


def inflow_from_stored_mapping(subway_riders: DataFrame, mapping_root: str, job_root: str) -> DataFrame:
    """Prepare subway inflow per dong with the newest stored station mapping alone.

    Fails, writing nothing, when no mapping is stored or the stored one is empty. Returns the
    inflow table as written.
    """
    spark = subway_riders.sparkSession
    mapping = spark.read.parquet(f"{runs.latest_run(spark, mapping_root)}/station_dong_mapping")
    if mapping.isEmpty():
        raise RuntimeError(f"the station mapping stored under {mapping_root} is empty; no inflow is written")
    inflow = marts.subway_by_dong_time_from_raw(subway_riders, marts.station_dong_bridge(mapping))
    run_id, run_dir = runs.start_run(spark, job_root)
    inflow.write.parquet(f"{run_dir}/subway_by_dong_time")
    runs.complete_run(spark, job_root, run_id)
    return spark.read.parquet(f"{run_dir}/subway_by_dong_time")


def analysis_results(spark: SparkSession, layers: Layers, job_root: str) -> DataFrame:
    """The thirteen results, each written as a headed CSV folder; returns row counts."""
    run_id, run_dir = runs.start_run(spark, job_root)
    results = Results(layers)
    counts = []
    for name in RESULT_TABLES:
        path = f"{run_dir}/{name}"
        write_result_csv(results.result(name), path)
        counts.append((name, _csv_rows(spark, path)))
    runs.complete_run(spark, job_root, run_id)
    return _counts_frame(spark, "result_name", counts)


# Schemas of the result tables as written, for reading them back typed.
RESULT_SCHEMAS = {
    **{
        f"top_{m}": (
            f"rank int, dong_code string, dong_name string, avg_{m} double, "
            + ", ".join(
                f"avg_{o} double"
                for o in (
                    "subway_inflow",
                    "living_population",
                    "stay_index",
                    "consumption_index",
                    "conversion_score",
                )
                if o != m
            )
        )
        for m in (
            "subway_inflow",
            "living_population",
            "stay_index",
            "consumption_index",
            "conversion_score",
        )
    },
    "time_slot_pattern": "time_slot string, rank int, dong_code string, dong_name string, "
    "avg_conversion_score double, avg_subway_inflow double, avg_living_population double, "
    "avg_stay_index double, avg_consumption_index double",
    "dong_market_type": "dong_code string, dong_name string, market_type string, "
    "avg_subway_inflow double, avg_living_population double, avg_stay_index double, "
    "avg_consumption_index double, avg_conversion_score double, night_conversion_score double, "
    "subway_inflow_tile int, stay_index_tile int, consumption_index_tile int, "
    "conversion_score_tile int, night_conversion_tile int",
    "dong_service_sales_mix": "dong_code string, dong_name string, service_type string, "
    "service_rank int, service_sales_amount bigint, total_sales_amount bigint, "
    "service_sales_ratio double",
}

def evidence_export(spark: SparkSession, results_root: str, job_root: str) -> DataFrame:
    """Evidence and summaries rebuilt from the newest written results, one CSV file each."""
    results_dir = runs.latest_run(spark, results_root)
    read = {}
    for name, schema in RESULT_SCHEMAS.items():
        path = f"{results_dir}/{name}"
        if not storage.path_exists(spark, path):
            raise FileNotFoundError(f"missing result folder: {name} ({path})")
        read[name] = read_result_csv(spark, path, schema)
    ev = labeled_evidence_from(read).cache()
    outputs = {
        "labeled_evidence": (ev, ["question_no", "time_slot", "rank", "dong_code"]),
        "labeled_winners": (evidence.labeled_winners(ev), [label_position("high_metric", METRICS), "dong_code"]),
        "time_slot_winners": (evidence.time_slot_winners(ev), ["time_slot"]),
        "market_type_counts": (evidence.market_type_counts(ev), [F.desc("dong_count"), "market_type", "market_type_label"]),
        "question_top_answers": (evidence.question_top_answers(ev), ["question_no"]),
    }
    run_id, run_dir = runs.start_run(spark, job_root)
    counts = []
    for name, (df, order) in outputs.items():
        write_single_csv(df, f"{run_dir}/{name}.csv", order)
        counts.append((name, _csv_rows(spark, f"{run_dir}/{name}.csv")))
    top10 = evidence.question_top10(ev)
    n_top10 = 0
    for qno in ("Q1", "Q2", "Q3", "Q4", "Q5"):
        part = top10.where(top10.question_no == qno)
        write_single_csv(part, f"{run_dir}/question_top10/{qno}.csv", ["rank"])
        n_top10 += _csv_rows(spark, f"{run_dir}/question_top10/{qno}.csv")
    counts.append(("question_top10", n_top10))
    mix = read["dong_service_sales_mix"]
    report = services.key_dong_service_mix(mix)
    headers = services.KEY_DONG_REPORT_HEADERS
    report_out = report.select(
        report.dong_name.alias(headers[0]),
        report.service_mix.alias(headers[1]),
        report.note.alias(headers[2]),
    )
    write_single_csv(report_out, f"{run_dir}/key_dong_service_mix.csv", bom=True)
    counts.append(("key_dong_service_mix", report.count()))
    ev.unpersist()
    runs.complete_run(spark, job_root, run_id)
    return _counts_frame(spark, "output_name", counts)
