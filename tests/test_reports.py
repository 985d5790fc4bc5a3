"""Report rules: key-dong service mix, evidence variants, audits."""

from pyspark.sql import functions as F

from conftest import data_dir
from dongflow import queries
from dongflow.plans import services


def test_key_dong_service_mix_orders_and_mixes_shared_names(spark):
    # Made-up service mix rows for the test: two dongs share the name "공동".
    mix = spark.createDataFrame(
        [
            ("1", "공동", "a", 1, 0.5),
            ("2", "공동", "b", 1, 0.25),
            ("1", "공동", "c", 2, 0.0625),
            ("3", "혼자", "d", 1, None),
        ],
        "dong_code string, dong_name string, service_type string, service_rank int, service_sales_ratio double",
    )
    out = services.key_dong_service_mix(mix, names=["없는동", "공동", "혼자"], top_n=2).collect()
    assert [r.position for r in out] == [1, 2, 3]
    assert out[0].service_mix == "" and out[0].note == services.MISSING_DONG_NOTE
    assert out[1].service_mix == "a 50.0%, b 25.0%" and out[1].note == ""
    assert out[2].service_mix == "d nan%"


def test_key_dong_service_mix_requires_columns(spark):
    import pytest

    bad = spark.createDataFrame([("x",)], "dong_name string")
    with pytest.raises(ValueError, match="service_type"):
        services.key_dong_service_mix(bad)


def test_labeled_evidence_shape_and_labels(spark):
    folder = data_dir("sf0.01")
    ev = queries.labeled_evidence(spark, folder)
    qae = queries.question_answer_evidence(spark, folder)
    rows = ev.collect()
    by_q = {}
    for r in rows:
        by_q.setdefault(r.question_no, []).append(r)
    assert all(r.rank is None for r in by_q["Q7"])
    assert len(by_q["Q7"]) == qae.where("question_no = 'Q7'").count()
    assert len(by_q["Q6"]) >= qae.where("question_no = 'Q6'").count()
    labels = {r.market_type: r.market_type_label for r in rows}
    assert labels.get("night_type", "야간형") == "야간형"
    slots = queries.time_slot_pattern(spark, folder).collect()
    best = {}
    for s in slots:
        cur = best.get(s.dong_code)
        if cur is None or (s.rank, s.time_slot) < cur:
            best[s.dong_code] = (s.rank, s.time_slot)
    for r in rows:
        assert r.dominant_time_slot == (best[r.dong_code][1] if r.dong_code in best else "")


def test_evidence_variant_diff_lists_every_q7_key(spark):
    folder = data_dir("sf0.01")
    diff = queries.evidence_variant_diff(spark, folder)
    q7 = diff.where("question_no = 'Q7'").count()
    assert q7 == queries.dong_market_type(spark, folder).count()


def test_dropped_slot_audit_totals(spark):
    folder = data_dir("sf0.01")
    audit = queries.dropped_slot_audit(spark, folder)
    sub = queries.subway_by_dong_time(spark, folder)
    total = sub.agg(F.sum("subway_inflow")).first()[0]
    assert audit.agg(F.sum("total_inflow")).first()[0] == total
    dropped = sub.where(F.col("time_slot").isin("00_06", "24_after")).agg(F.sum("subway_inflow")).first()[0]
    assert audit.agg(F.sum("dropped_inflow")).first()[0] == dropped


def test_duplicate_report_counts(spark):
    folder = data_dir("odd")
    rep = {r.table_name: r for r in queries.duplicate_delivery_report(spark, folder).collect()}
    raw = spark.read.parquet(f"{folder}/market_areas.parquet")
    assert rep["market_areas"].rows == raw.count()
    assert rep["market_areas"].distinct_rows == raw.distinct().count()


def test_station_mapping_agreement_counts_every_case(spark):
    from dongflow.plans import stations

    # Made-up station assignments covering agreement, disagreement, one-sided
    # and unassigned stations on two lines.
    by_reply = spark.createDataFrame(
        [("A", "L1", "d1"), ("B", "L1", "d2"), ("C", "L1", "d3"), ("E", "L2", "d5"), ("F", "L2", None)],
        "station_name string, line_name string, dong_code string",
    )
    by_shape = spark.createDataFrame(
        [("A", "L1", "d1"), ("B", "L1", "d9"), ("D", "L1", "d4"), ("E", "L2", "d5"), ("F", "L2", None)],
        "station_name string, line_name string, dong_code string",
    )
    out = {r.line_name: r for r in stations.station_mapping_agreement(by_reply, by_shape).collect()}
    l1, l2 = out["L1"], out["L2"]
    assert (l1.stations, l1.agree, l1.differ, l1.reply_only, l1.shape_only, l1.unassigned) == (4, 1, 1, 1, 1, 0)
    assert l1.agreement_rate == 0.25
    assert (l2.stations, l2.agree, l2.unassigned) == (2, 1, 1)
    assert l2.agreement_rate == 0.5


def test_scores_equal_but_for_their_last_digits_tie(spark):
    from dongflow.plans import evidence, questions

    # Made-up mart rows: both bands of dong 1 have a mean score of 1.5, and dong 2 has the same, but for the last digits.
    mart = spark.createDataFrame(
        [("1", "14_17", 1.4999999999999916), ("1", "21_24", 1.5000000000000138), ("2", "14_17", 1.5000000000000299)],
        "dong_code string, time_slot string, conversion_score double",
    )
    bands = {r.dong_code: r.dominant_time_slot for r in evidence.dominant_band_by_score(mart).collect()}
    assert bands == {"1": "14_17", "2": "14_17"}
    for other in ("subway_inflow", "living_population", "stay_index", "consumption_index"):
        mart = mart.withColumn(other, F.lit(1.0))
    mart = mart.withColumn("dong_name", F.lit("동"))
    assert [(r.rank, r.dong_code) for r in questions.top_metric(mart, "conversion_score").orderBy("rank").collect()] == [(1, "1"), (2, "2")]
    slots = questions.time_slot_pattern(mart).where("time_slot = '14_17'").orderBy("rank").collect()
    assert [r.dong_code for r in slots] == ["1", "2"]
