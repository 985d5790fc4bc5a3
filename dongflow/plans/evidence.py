"""Evidence tables that tie the answers of questions 1 to 7 to context.

Two variants exist on purpose. The mart-built evidence (``question_answer_
evidence``) ranks Q7 and takes the dominant band as the band with the highest
mean conversion score. The results-built evidence (``labeled_evidence``) is
rebuilt from the written result tables: Q6 keeps the top 20, Q7 has no rank,
types get display labels and the dominant band is the band of best rank.
All per-dong lookups are small (one row per dong) and are joined by dong_code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dongflow.functions import comparable, label_lookup
from dongflow.operators import label_position, rank_desc, sorted_distinct_join
from dongflow.plans.marts import METRICS
from dongflow.plans.questions import AVG_METRICS
from dongflow.plans.services import top_service_lists

# Display labels of the dong types.
MARKET_TYPE_LABELS = {
    "night_type": "야간형",
    "overall_type": "종합형",
    "consumption_type": "소비전환형",
    "inflow_type": "유입형",
    "stay_type": "체류형",
    "general_type": "일반형",
}

# Order in which figures draw the type labels.
FIGURE_LABELS = ("야간형", "종합형", "소비전환형", "유입형", "체류형", "일반형")

# Question numbers of the five metric rankings, in order.
METRIC_QUESTIONS = tuple(zip(("Q1", "Q2", "Q3", "Q4", "Q5"), METRICS))

TIME_SLOT_KEY = "time_slot_strong_pattern"
MARKET_TYPE_KEY = "dong_market_type"

EVIDENCE_BASE_COLUMNS = (
    "question_no",
    "question_key",
    "rank",
    "time_slot",
    "dong_code",
    "dong_name",
    "metric_name",
    "metric_value",
    *AVG_METRICS,
)


def market_names_by_dong(market_bridge: DataFrame) -> DataFrame:
    """Per dong: its distinct market names, sorted by code point, joined with '; '."""
    return market_bridge.groupBy("dong_code").agg(
        sorted_distinct_join(F.col("market_name")).alias("market_names")
    )


def dominant_band_by_score(mart: DataFrame) -> DataFrame:
    """Per dong: the band with the highest non-NULL mean conversion score (earlier band on ties)."""
    per_band = (
        mart.groupBy("dong_code", "time_slot")
        .agg(F.avg("conversion_score").alias("_s"))
        .where(F.col("_s").isNotNull())
    )
    return per_band.groupBy("dong_code").agg(
        F.min_by(F.col("time_slot"), F.struct(-comparable(F.col("_s")), F.col("time_slot"))).alias(
            "dominant_time_slot"
        )
    )


def dominant_band_by_rank(slot_pattern: DataFrame) -> DataFrame:
    """Per dong: the band where its time_slot_pattern rank is lowest (earlier band on ties)."""
    return slot_pattern.groupBy("dong_code").agg(
        F.min_by(F.col("time_slot"), F.struct(F.col("rank"), F.col("time_slot"))).alias(
            "dominant_time_slot"
        )
    )


def _metric_rows(rankings: Mapping[str, DataFrame]) -> DataFrame:
    parts = []
    for qno, metric in METRIC_QUESTIONS:
        r = rankings[metric]
        parts.append(
            r.select(
                F.lit(qno).alias("question_no"),
                F.lit(f"{metric}_top_dong").alias("question_key"),
                F.col("rank").cast("int").alias("rank"),
                F.lit("").alias("time_slot"),
                "dong_code",
                "dong_name",
                F.lit(f"avg_{metric}").alias("metric_name"),
                F.col(f"avg_{metric}").alias("metric_value"),
                *AVG_METRICS,
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _slot_rows(slot_pattern: DataFrame) -> DataFrame:
    return slot_pattern.select(
        F.lit("Q6").alias("question_no"),
        F.lit(TIME_SLOT_KEY).alias("question_key"),
        F.col("rank").cast("int").alias("rank"),
        "time_slot",
        "dong_code",
        "dong_name",
        F.lit("avg_conversion_score").alias("metric_name"),
        F.col("avg_conversion_score").alias("metric_value"),
        *AVG_METRICS,
    )


def _type_rows(market_type: DataFrame, ranked: bool) -> DataFrame:
    if ranked:
        rank = rank_desc(comparable(F.col("avg_conversion_score")), ["dong_code"])
    else:
        rank = F.lit(None).cast("int")
    return market_type.select(
        F.lit("Q7").alias("question_no"),
        F.lit(MARKET_TYPE_KEY).alias("question_key"),
        rank.alias("rank"),
        F.lit("").alias("time_slot"),
        "dong_code",
        "dong_name",
        F.col("market_type").alias("metric_name"),
        F.col("avg_conversion_score").alias("metric_value"),
        *AVG_METRICS,
    )


def result_interpretation_support(
    rankings: Mapping[str, DataFrame],
    market_bridge: DataFrame,
    service_mix: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """The rank-1 dong of each metric with its markets, top services and dominant band."""
    winners = None
    for _, metric in METRIC_QUESTIONS:
        w = rankings[metric].where(F.col("rank") == 1).select(
            "dong_code", "dong_name", F.lit(metric).alias("high_metric")
        )
        winners = w if winners is None else winners.unionByName(w)
    out = (
        winners.join(market_names_by_dong(market_bridge), "dong_code", "left")
        .join(top_service_lists(service_mix, 5), "dong_code", "left")
        .join(dominant_band_by_score(mart), "dong_code", "left")
    )
    return out.select(
        "dong_code",
        "dong_name",
        "high_metric",
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c)
            for c in ("market_names", "top_service_types", "dominant_time_slot")
        ],
    )


def question_answer_evidence(
    rankings: Mapping[str, DataFrame],
    slot_pattern_top10: DataFrame,
    market_type: DataFrame,
    market_bridge: DataFrame,
    service_mix: DataFrame,
    mart: DataFrame,
) -> DataFrame:
    """Q1-Q7 in one long table, each row with type, markets, services and dominant band."""
    rows = (
        _metric_rows(rankings)
        .unionByName(_slot_rows(slot_pattern_top10))
        .unionByName(_type_rows(market_type, ranked=True))
    )
    types = market_type.select("dong_code", F.col("market_type"))
    enriched = (
        rows.join(types, "dong_code", "left")
        .join(market_names_by_dong(market_bridge), "dong_code", "left")
        .join(top_service_lists(service_mix, 5), "dong_code", "left")
        .join(dominant_band_by_score(mart), "dong_code", "left")
    )
    return enriched.select(
        *EVIDENCE_BASE_COLUMNS,
        *[
            F.coalesce(F.col(c), F.lit("")).alias(c)
            for c in ("market_type", "market_names", "top_service_types", "dominant_time_slot")
        ],
    )


def labeled_evidence(
    rankings: Mapping[str, DataFrame],
    slot_pattern: DataFrame,
    market_type: DataFrame,
    service_mix: DataFrame,
) -> DataFrame:
    """Evidence rebuilt from result tables: labels, top services, best-rank band.

    Inputs are the result tables as read back (text NULLs already ``''``).
    """
    rows = (
        _metric_rows(rankings)
        .unionByName(_slot_rows(slot_pattern))
        .unionByName(_type_rows(market_type, ranked=False))
    )
    types = market_type.groupBy("dong_code").agg(F.first("market_type").alias("market_type"))
    enriched = (
        rows.join(types, "dong_code", "left")
        .join(top_service_lists(service_mix, 5, skip_blank=True), "dong_code", "left")
        .join(dominant_band_by_rank(slot_pattern), "dong_code", "left")
    )
    mtype = F.coalesce(F.col("market_type"), F.lit(""))
    return enriched.select(
        *EVIDENCE_BASE_COLUMNS,
        mtype.alias("market_type"),
        label_lookup(mtype, MARKET_TYPE_LABELS).alias("market_type_label"),
        F.coalesce(F.col("top_service_types"), F.lit("")).alias("top_service_types"),
        F.coalesce(F.col("dominant_time_slot"), F.lit("")).alias("dominant_time_slot"),
    )


def labeled_winners(evidence: DataFrame) -> DataFrame:
    """Rank-1 rows of Q1-Q5, one per winning metric, in question order."""
    metric_of = F.create_map(*[x for q, m in METRIC_QUESTIONS for x in (F.lit(q), F.lit(m))])
    rows = evidence.where(
        F.col("question_no").isin([q for q, _ in METRIC_QUESTIONS]) & (F.col("rank") == 1)
    )
    return rows.select(
        "dong_code",
        "dong_name",
        F.element_at(metric_of, F.col("question_no")).alias("high_metric"),
        "top_service_types",
        "dominant_time_slot",
        "market_type",
        "market_type_label",
        F.col("question_no").alias("_q"),
    ).orderBy("_q", "dong_code").drop("_q")


def question_top10(evidence: DataFrame, n: int = 10) -> DataFrame:
    """Rows ranked 1..n of each of Q1-Q5, sorted by question and rank."""
    return evidence.where(
        F.col("question_no").isin([q for q, _ in METRIC_QUESTIONS])
        & (F.col("rank") >= 1)
        & (F.col("rank") <= n)
    ).orderBy("question_no", "rank")


def question_top_answers(evidence: DataFrame) -> DataFrame:
    """The best-ranked row of each of Q1-Q5 that has rows."""
    rows = evidence.where(F.col("question_no").isin([q for q, _ in METRIC_QUESTIONS]))
    w = Window.partitionBy("question_no").orderBy(F.col("rank").asc_nulls_last(), "dong_code")
    return (
        rows.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == 1)
        .drop("_n")
        .orderBy("question_no")
    )


def time_slot_winners(evidence: DataFrame) -> DataFrame:
    """The Q6 rows of rank 1, one per band, sorted by band."""
    return evidence.where((F.col("question_no") == "Q6") & (F.col("rank") == 1)).orderBy(
        "time_slot"
    )


def market_type_counts(evidence: DataFrame) -> DataFrame:
    """Number of Q7 rows per (market_type, market_type_label), largest first."""
    return (
        evidence.where(F.col("question_no") == "Q7")
        .groupBy("market_type", "market_type_label")
        .agg(F.count(F.lit(1)).alias("dong_count"))
        .orderBy(F.col("dong_count").desc(), "market_type", "market_type_label")
    )


def report_figure_data(evidence: DataFrame, n: int = 10) -> DataFrame:
    """All bars of the seven report figures, numbered in drawing order per question.

    Q1 to Q5 draw their ranks 1 to ``n`` upwards, the lowest first; Q6 draws the best dong of
    each band; Q7 draws the number of dongs per type in the fixed order of labels.
    """
    columns = ["question_no", "category", "dong_name", "value"]
    top = question_top10(evidence, n).select("question_no", F.col("dong_name").alias("category"), "dong_name", F.col("metric_value").alias("value"), (-F.col("rank")).alias("_first"), F.lit("").alias("_then"))
    slots = time_slot_winners(evidence).select("question_no", F.col("time_slot").alias("category"), "dong_name", F.col("metric_value").alias("value"), F.lit(0).alias("_first"), F.col("time_slot").alias("_then"))
    types = evidence.where("question_no = 'Q7'").groupBy("question_no", F.col("market_type_label").alias("category")).agg(F.count("*").cast("double").alias("value"))
    types = types.select("*", F.lit(None).cast("string").alias("dong_name"), F.coalesce(label_position("category", FIGURE_LABELS), F.lit(len(FIGURE_LABELS) + 1)).alias("_first"), F.col("category").alias("_then"))
    bars = top.unionByName(slots).unionByName(types)
    position = F.row_number().over(Window.partitionBy("question_no").orderBy("_first", "_then", "value"))
    return bars.select(*columns, position.alias("position")).select("question_no", "position", *columns[1:]).orderBy("question_no", "position")


def evidence_variant_diff(sql_evidence: DataFrame, results_evidence: DataFrame) -> DataFrame:
    """Keys where the two evidence variants disagree on rank or dominant band."""
    keys = ["question_no", "time_slot", "dong_code"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.select(
            *keys,
            F.col("rank").alias(f"{tag}_rank"),
            F.col("dominant_time_slot").alias(f"{tag}_dominant_time_slot"),
            F.lit(True).alias(f"_{tag}"),
        )

    j = side(sql_evidence, "sql").join(side(results_evidence, "python"), keys, "full_outer")
    differs = ~F.col("sql_rank").eqNullSafe(F.col("python_rank")) | ~F.col(
        "sql_dominant_time_slot"
    ).eqNullSafe(F.col("python_dominant_time_slot"))
    return j.where(differs).select(
        *keys, "sql_rank", "python_rank", "sql_dominant_time_slot", "python_dominant_time_slot"
    )
