"""Comparisons between signals, quarters, districts and ages on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from dongflow.plans import audits, evidence, jobs, marts, quarantine, statistics
from dongflow.plans.incremental import MartRefresher
from dongflow.plans.layers import Layers
from dongflow.sources import runs
from dongflow.sources.feeds import FEED_SCHEMAS, Feeds


def _feed(spark, table, *rows):
    """Rows of a raw feed with the given cells; all others are null."""
    schema = spark.createDataFrame([], FEED_SCHEMAS[table]).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _mean_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


def test_bars_of_figures(spark):
    rows = [("Q1", 1, "", "같은동", 9.0, "일반형"), ("Q1", 2, "", "같은동", 8.0, "일반형"), ("Q1", 11, "", "밖", 1.0, ""), ("Q6", 1, "21_24", "가", 1.0, ""),
            ("Q6", 1, "06_11", "나", 2.0, ""), ("Q6", 2, "06_11", "다", 1.0, ""), ("Q7", None, "", "가", 1.0, "일반형"), ("Q7", None, "", "나", 1.0, "야간형"), ("Q7", None, "", "다", 1.0, "일반형")]
    ev = spark.createDataFrame(rows, "question_no string, rank int, time_slot string, dong_name string, metric_value double, market_type_label string")
    assert [tuple(r) for r in evidence.report_figure_data(ev).collect()] == [
        ("Q1", 1, "같은동", "같은동", 8.0), ("Q1", 2, "같은동", "같은동", 9.0), ("Q6", 1, "06_11", "나", 2.0), ("Q6", 2, "21_24", "가", 1.0),
        ("Q7", 1, "야간형", None, 1.0), ("Q7", 2, "일반형", None, 2.0),
    ]


def test_faults_in_all_feeds(spark):
    # Made-up faulty deliveries.
    rows = {
        "living_people": [{"base_date_id": "2025-01-02", "hour_code": "1", "total_living_population": "*"}, {"base_date_id": "20250102", "dong_code": "d", "total_living_population": " "}],
        "subway_riders": [{"transport_date": "2025-01-02", "station_name": "역", "boarding_type": " 하차", "count_06_07": "1,234"}] * 2 + [{"boarding_type": "승차"}],
        "market_sales": [{"quarter_code_raw": "20251", "market_code": "m", "sales_amount_00_06": "1E+07"}],
        "market_areas": [{"market_code": "m", "x_coord": "-"}],
        "station_list": [{"station_name": "역", "latitude": "N37"}, {"station_name": "역"}],
    }
    found = {t: [(r.row_key, r.problem_columns, r.outcome) for r in quarantine.faulty_rows(t, _feed(spark, t, *r)).collect()] for t, r in rows.items()}
    assert found == {
        "living_people": [("2025-01-02|1|", "base_date_id; dong_code; total_living_population", "dropped")],
        "subway_riders": [("2025-01-02||역| 하차|", "count_06_07", "kept")] * 2,
        "market_sales": [("20251|m|", "sales_amount_00_06", "kept")],
        "market_areas": [("m", "dong_code; x_coord", "dropped")],
        "station_list": [("역|", "latitude", "kept")],
    }


def test_no_inflow_without_a_stored_mapping(spark, tmp_path):
    riders = _feed(spark, "subway_riders", {"transport_date": "2025-01-02", "station_name": "역", "line_name": "1호선", "boarding_type": "하차", "count_06_07": "5"})
    mapping, inflow = f"{tmp_path}/mapping", f"{tmp_path}/inflow"
    with pytest.raises(FileNotFoundError):
        jobs.inflow_from_stored_mapping(riders, mapping, inflow)
    row = ("역", "1호선", "d", "동", "shape")
    for rows in ([], [row]):
        run_id, run_dir = runs.start_run(spark, mapping)
        spark.createDataFrame(rows, "station_name string, line_name string, dong_code string, dong_name string, source string").write.parquet(f"{run_dir}/station_dong_mapping")
        runs.complete_run(spark, mapping, run_id)
        if not rows:
            with pytest.raises(RuntimeError, match="empty"):
                jobs.inflow_from_stored_mapping(riders, mapping, inflow)
            assert not (tmp_path / "inflow").exists()
    found = jobs.inflow_from_stored_mapping(riders, mapping, inflow).where("subway_inflow IS NOT NULL").collect()
    assert [(r.dong_code, r.time_slot, r.subway_inflow) for r in found] == [("d", "06", 5)]


def test_coverage_counts_a_row_once_per_stage(spark):
    market = spark.createDataFrame([("m", "a", "가"), ("m", "b", "나"), ("m", "a", "가동")], "market_code string, dong_code string, dong_name string")
    station = spark.createDataFrame([("역", "1호선", "a", "가"), ("역", "1호선", "b", "나"), ("먼역", "1호선", "c", "다")], "station_name string, line_name string, dong_code string, dong_name string")
    mart = spark.createDataFrame([("2025Q1", "a", "가", "06_11"), ("2025Q1", "b", "나", "06_11")], "quarter_code string, dong_code string, dong_name string, time_slot string")
    person = {"base_date_id": "20250102", "hour_code": "7", "dong_code": "a", "total_living_population": "2.5"}
    people = _feed(spark, "living_people", person, person, {**person, "hour_code": "12"}, {**person, "dong_code": "z"}, {**person, "total_living_population": "*"})
    line = {"transport_date": "2025-01-02", "line_name": "1호선", "station_name": "역", "boarding_type": "하차", "count_before_06": "1", "count_08_09": "4"}
    riders = _feed(spark, "subway_riders", line, {**line, "station_name": "먼역"}, {**line, "station_name": "밖"})
    sales = _feed(spark, "market_sales", {"quarter_code_raw": "20251", "market_code": "m", "sales_amount_06_11": "7", "sales_amount_21_24": "1"}, {"quarter_code_raw": "20252", "market_code": "x"})
    found = {(r.signal, r.quarter_code): tuple(r)[2:] for r in audits.mart_signal_coverage(people, riders, sales, market, station, mart).collect()}
    assert found == {
        ("living_population", "2025Q1"): (5, 4, 3, 10.0, 7.5, 5.0, 0.5), ("subway_inflow", "2025Q1"): (60, 40, 5, 15.0, 10.0, 4.0, pytest.approx(4 / 15)),
        ("sales_amount", "2025Q1"): (6, 6, 1, 8.0, 8.0, 7.0, 0.875), ("sales_amount", "2025Q2"): (6, 0, 0, 0.0, 0.0, 0.0, None),
    }


def test_sales_of_weekends_are_spread_over_their_calendar_days(spark):
    bridge = spark.createDataFrame([("m", "d", "동")], "market_code string, dong_code string, dong_name string")
    sales = _feed(spark, "market_sales", *[{"quarter_code_raw": "20251", "market_code": "m", "weekday_sales_amount": "320", "weekend_sales_amount": "130"}] * 2)
    # A Friday, a Saturday and a Sunday; hours before 6 do not count.
    rows = [("2025-01-03", "12", 4.0), ("2025-01-04", "06", 6.0), ("2025-01-05", "23", 10.0), ("2025-01-05", "05", 99.0), ("2025-01-05", "00_06", 99.0)]
    sums = spark.createDataFrame(rows, "day string, time_slot string, value double").select(
        F.col("day").cast("date").alias("day"), F.lit("2025Q1").alias("quarter_code"), F.lit("d").alias("dong_code"), F.lit("동").alias("dong_name"), "time_slot", "value"
    )
    people, inflow = (sums.withColumnsRenamed({"day": day, "value": value}) for day, value in (("base_date", "living_population"), ("transport_date", "subway_inflow")))
    found = {r.day_type: (r.subway_inflow, r.living_population, r.sales_amount, r.sales_per_day, r.conversion_score) for r in marts.day_type_mart(people, inflow, sales, bridge).collect()}
    # The first quarter of 2025 has 64 weekdays and 26 days of weekends.
    assert found == {"weekday": (4.0, 4.0, 640, 10.0, 0.0), "weekend": (8.0, 8.0, 260, 10.0, 0.0)}


def test_repaired_stations_add_exactly_their_passengers(spark, tmp_path):
    """Names and places are made up for the test."""
    rider = lambda name, n, line="2": {"transport_date": "2025-01-02", "station_name": name, "line_name": line, "boarding_type": "하차", "count_06_07": str(n)}
    riders = _feed(spark, "subway_riders", *[
        rider("Mill", 1), rider("Mill (East)", 2), rider("Mill (East)", 4), rider("M ill(", 8), rider("Mill", 16, "3"), rider("(Mill)", 32),
        rider("Quay(1)", 64), rider("Cafe\u0301", 128), rider("Dock(a)", 256),
    ])
    rows = [("Mill", "a"), ("Quay", "a"), ("Quay(2)", "b"), ("Caf\u00e9", "b"), ("Dock(z)", "c"), ("Dock (b)", "c")]
    bridge = spark.createDataFrame([(n, "2", d, d.upper(), "shape") for n, d in rows], "station_name string, line_name string, dong_code string, dong_name string, source string")
    layers = Layers(Feeds(spark, subway_riders=riders, station_list=_feed(spark, "station_list")), station_dong_bridge=bridge)
    found = jobs.repair_station_names(layers, str(tmp_path))
    assert {(r.station_name, r.line_name): (r.outcome, r.matched_name, r.dong_code, r.passengers) for r in found.collect()} == {
        ("Mill (East)", "2"): ("repaired", "Mill", "a", 6), ("M ill(", "2"): ("repaired", "Mill", "a", 8), ("Mill", "3"): ("unknown", None, None, 16),
        ("(Mill)", "2"): ("unknown", None, None, 32), ("Quay(1)", "2"): ("ambiguous", None, None, 64), ("Cafe\u0301", "2"): ("repaired", "Caf\u00e9", "b", 128),
        ("Dock(a)", "2"): ("repaired", "Dock(z)", "c", 256),
    }
    completed = spark.read.parquet(f"{runs.latest_run(spark, str(tmp_path))}/station_dong_bridge")
    assert bridge.exceptAll(completed).isEmpty() and completed.count() == len(rows) + 4
    inflow = marts.subway_by_dong_time_from_raw(riders, completed).groupBy("dong_code", "dong_name").agg(F.sum("subway_inflow")).collect()
    assert sorted(map(tuple, inflow)) == [("a", "A", 15), ("b", "B", 128), ("c", "C", 256)]


def test_refresh_reads_only_touched_quarters(spark, tmp_path):
    refresher = MartRefresher(spark, str(tmp_path), Feeds(spark))
    sales = _feed(spark, "market_sales", *[{"quarter_code_raw": q, "market_code": m} for q, m in (("20244", "a"), ("20251", "b"), ("20251", "b"), (None, "c"))])
    for batch in ("first", "second", "second"):
        refresher.land(batch, {"market_sales": sales})
    landed = refresher.landed_feed("market_sales", ["2025Q1"])
    assert landed.columns == sales.columns and [r.market_code for r in landed.collect()] == ["b"] * 4
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(landed_quarter" in plan or "PartitionFilters: [isnotnull(landed_quarter" in plan
    assert refresher.landed_feed("living_people", ["2025Q1"]).isEmpty()


def test_repeated_batches_do_only_what_a_stop_left_open(spark, tmp_path, monkeypatch):
    refreshed = []
    monkeypatch.setattr(MartRefresher, "refresh", lambda self, quarters: refreshed.append(quarters))
    refresher = MartRefresher(spark, str(tmp_path), Feeds(spark))
    sales = _feed(spark, "market_sales", *[{"quarter_code_raw": q, "market_code": "a"} for q in ("20244", "20251", None)])
    people = _feed(spark, "living_people", {"base_date_id": "20250401"}, {"base_date_id": "none"})
    refresher.land("first", {"market_sales": sales, "living_people": people})  # and then a stop
    touched = ["2024Q4", "2025Q1", "2025Q2"]
    for _ in range(2):
        assert refresher.apply_batch("first", {"market_sales": sales, "living_people": people}) == touched
    assert refreshed == [touched]


def test_dongs_of_like_profiles_share_a_cluster(spark):
    level = {"a": 10, "b": 11, "c": 90_000, "d": 95_000}
    rows = [("2025Q1", d, d.upper(), band, float(n), float(n), n) for d, n in level.items() for band in ("06_11", "17_21")]
    mart = spark.createDataFrame(rows, "quarter_code string, dong_code string, dong_name string, time_slot string, subway_inflow double, living_population double, sales_amount bigint")
    cluster = {r.dong_code: r.cluster for r in statistics.dong_profile_clusters(mart, k=2).collect()}
    assert cluster["a"] == cluster["b"] != cluster["c"] == cluster["d"]
