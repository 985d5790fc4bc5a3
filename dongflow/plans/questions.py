"""The seven questions over the quarterly mart, plus the profile and night views.

Rankings run on one-row-per-dong (or per band and dong) summaries, whose size
is the number of dongs, not the number of raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.functions import comparable, positive_ratio
from dongflow.functions.timecodes import NIGHT_BAND
from dongflow.operators import group_top_k, ntile_desc, rank_desc, top_k
from dongflow.plans.marts import METRICS

AVG_METRICS = tuple(f"avg_{m}" for m in METRICS)

# Dong types, by priority: the first matching rule wins.
MARKET_TYPES = (
    "night_type",
    "overall_type",
    "consumption_type",
    "inflow_type",
    "stay_type",
    "general_type",
)


def _summary_aggs():
    return [F.max("dong_name").alias("dong_name")] + [
        F.avg(m).alias(f"avg_{m}") for m in METRICS
    ]


def dong_summary(mart: DataFrame) -> DataFrame:
    """One row per dong: greatest name and the means of the five metrics."""
    return mart.groupBy("dong_code").agg(*_summary_aggs())


def band_summary(mart: DataFrame) -> DataFrame:
    """One row per (time_slot, dong): greatest name and the five means."""
    return mart.groupBy("time_slot", "dong_code").agg(*_summary_aggs())


def top_metric(mart: DataFrame, metric: str, k: int = 20) -> DataFrame:
    """The k dongs with the highest mean ``metric`` (one of the five metrics)."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}")
    ranked_col = f"avg_{metric}"
    ranked = top_k(dong_summary(mart), comparable(F.col(ranked_col)), k, ["dong_code"])
    rest = [c for c in AVG_METRICS if c != ranked_col]
    return ranked.select("rank", "dong_code", "dong_name", ranked_col, *rest)


def time_slot_pattern(mart: DataFrame, k: int = 20) -> DataFrame:
    """Per band, the k dongs with the highest mean conversion score."""
    summary = band_summary(mart).where(F.col("avg_conversion_score").isNotNull())
    ranked = group_top_k(summary, ["time_slot"], comparable(F.col("avg_conversion_score")), k, ["dong_code"])
    rest = [c for c in AVG_METRICS if c != "avg_conversion_score"]
    return ranked.select(
        "time_slot", "rank", "dong_code", "dong_name", "avg_conversion_score", *rest
    )


def dong_market_type(mart: DataFrame) -> DataFrame:
    """A type for every dong from quintiles of five per-dong measures."""
    summary = mart.groupBy("dong_code").agg(
        *_summary_aggs(),
        F.avg(
            F.when(F.col("time_slot") == F.lit(NIGHT_BAND), F.col("conversion_score"))
        ).alias("night_conversion_score"),
    )
    tiles = {
        "subway_inflow_tile": "avg_subway_inflow",
        "stay_index_tile": "avg_stay_index",
        "consumption_index_tile": "avg_consumption_index",
        "conversion_score_tile": "avg_conversion_score",
        "night_conversion_tile": "night_conversion_score",
    }
    tiled = summary.select(
        "*", *[ntile_desc(comparable(F.col(src)), 5, ["dong_code"]).alias(name) for name, src in tiles.items()]
    )
    market_type = (
        F.when(F.col("night_conversion_tile") == 1, F.lit("night_type"))
        .when(F.col("conversion_score_tile") == 1, F.lit("overall_type"))
        .when(F.col("consumption_index_tile") == 1, F.lit("consumption_type"))
        .when(
            (F.col("subway_inflow_tile") == 1) & (F.col("stay_index_tile") > 2),
            F.lit("inflow_type"),
        )
        .when(
            (F.col("stay_index_tile") == 1) & (F.col("consumption_index_tile") > 2),
            F.lit("stay_type"),
        )
        .otherwise(F.lit("general_type"))
    )
    return tiled.select(
        "dong_code",
        "dong_name",
        market_type.alias("market_type"),
        *AVG_METRICS,
        "night_conversion_score",
        *tiles.keys(),
    )


def top_dong_time_profile(mart: DataFrame, k: int = 10) -> DataFrame:
    """Quarter x band rows of the k dongs with the highest mean conversion score."""
    top = top_metric(mart, "conversion_score", k).select("rank", "dong_code")
    detail = mart.join(top, "dong_code", "inner")
    prof = detail.groupBy("rank", "quarter_code", "dong_code", "time_slot").agg(
        F.max("dong_name").alias("dong_name"),
        F.avg("subway_inflow").alias("subway_inflow"),
        F.avg("living_population").alias("living_population"),
        F.sum("sales_amount").alias("sales_amount"),
        F.avg("stay_index").alias("stay_index"),
        F.avg("consumption_index").alias("consumption_index"),
        F.avg("conversion_score").alias("conversion_score"),
    )
    return prof.select(
        "rank",
        "quarter_code",
        "dong_code",
        "dong_name",
        "time_slot",
        "subway_inflow",
        "living_population",
        "sales_amount",
        "stay_index",
        "consumption_index",
        "conversion_score",
    ).orderBy("rank", "quarter_code", "time_slot")


def night_sales_pattern(mart: DataFrame, k: int = 50) -> DataFrame:
    """Dongs with positive mart sales, ranked by their late-evening share."""
    per_dong = mart.groupBy("dong_code").agg(
        F.max("dong_name").alias("dong_name"),
        F.sum("sales_amount").alias("total_sales_amount"),
        F.coalesce(
            F.sum(F.when(F.col("time_slot") == F.lit(NIGHT_BAND), F.col("sales_amount"))),
            F.lit(0).cast("bigint"),
        ).alias("night_sales_amount"),
    ).where(F.col("total_sales_amount") > 0)
    with_ratio = per_dong.withColumn(
        "night_sales_ratio", positive_ratio(F.col("night_sales_amount"), F.col("total_sales_amount"))
    )
    from pyspark.sql import Window

    w = Window.orderBy(
        F.col("night_sales_ratio").desc_nulls_last(),
        F.col("total_sales_amount").desc_nulls_last(),
        F.col("dong_code").asc(),
    )
    ranked = with_ratio.withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= k
    )
    return ranked.select(
        "rank", "dong_code", "dong_name", "total_sales_amount", "night_sales_amount", "night_sales_ratio"
    )


__all__ = [
    "AVG_METRICS",
    "MARKET_TYPES",
    "band_summary",
    "dong_market_type",
    "dong_summary",
    "night_sales_pattern",
    "rank_desc",
    "time_slot_pattern",
    "top_dong_time_profile",
    "top_metric",
]
