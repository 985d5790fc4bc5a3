"""Sales by line of business (service type) per dong."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.functions.text import format_share
from dongflow.operators import group_top_k, require_columns, share_of_group
from dongflow.operators.collect import ordered_join
from dongflow.plans.questions import top_metric

# Dong codes always watched by the service report, besides the top ten.
DEFAULT_PINNED_DONGS = ("11680640", "11440660", "11560540", "11230545")

# Dong names of the default key-dong service report, in report order.
DEFAULT_KEY_DONGS = (
    "역삼1동",
    "잠실6동",
    "여의동",
    "서교동",
    "방배2동",
    "불광1동",
    "제기동",
    "소공동",
    "가산동",
)

# Note written for a requested dong name that has no service rows.
MISSING_DONG_NOTE = "dong_service_sales_mix.csv에서 해당 행정동을 찾지 못함"

# Report headers (dong, top services and sales shares, note).
KEY_DONG_REPORT_HEADERS = ("행정동", "상위 업종 및 매출 비중", "비고")


def service_sales(sales: DataFrame, market_bridge: DataFrame) -> DataFrame:
    """Sales per (dong, service type) over all quarters and bands.

    NULL service types are excluded; a market under two dongs counts in full in
    both. The sales facts are aggregated per (market, service) first, so the
    join with the bridge sees one row per market and service.
    """
    per_market = (
        sales.where(F.col("service_type").isNotNull())
        .groupBy("market_code", "service_type")
        .agg(F.sum("sales_amount").alias("sales_amount"))
    )
    bridge = market_bridge.select("market_code", "dong_code", "dong_name")
    joined = per_market.join(bridge, "market_code", "inner")
    return joined.groupBy("dong_code", "service_type").agg(
        F.max("dong_name").alias("dong_name"), F.sum("sales_amount").alias("sales_amount")
    )


def dong_service_sales_mix(sales: DataFrame, market_bridge: DataFrame, k: int = 10) -> DataFrame:
    """Top k service types per dong with their share of the dong's (uncut) total."""
    per_service = service_sales(sales, market_bridge)
    total, share = share_of_group("sales_amount", ["dong_code"])
    with_share = per_service.select(
        "dong_code",
        "dong_name",
        "service_type",
        F.col("sales_amount").alias("service_sales_amount"),
        total.alias("total_sales_amount"),
        share.alias("service_sales_ratio"),
    )
    ranked = group_top_k(
        with_share, ["dong_code"], "service_sales_amount", k, ["service_type"], "service_rank"
    )
    return ranked.select(
        "dong_code",
        "dong_name",
        "service_type",
        "service_rank",
        "service_sales_amount",
        "total_sales_amount",
        "service_sales_ratio",
    ).orderBy("dong_code", "service_rank")


def top_dong_service_top5(
    mart: DataFrame,
    sales: DataFrame,
    market_bridge: DataFrame,
    pinned: Sequence[str] = DEFAULT_PINNED_DONGS,
    k: int = 5,
    top_dongs: int = 10,
) -> DataFrame:
    """Top k services of the best dongs by conversion score plus pinned codes."""
    spark = mart.sparkSession
    pinned_df = spark.createDataFrame([(c,) for c in pinned], "dong_code string")
    best = top_metric(mart, "conversion_score", top_dongs).select("dong_code")
    watch = pinned_df.unionByName(best).distinct()
    per_service = service_sales(sales, market_bridge).join(watch, "dong_code", "left_semi")
    ranked = group_top_k(per_service, ["dong_code"], "sales_amount", k, ["service_type"], "service_rank")
    return ranked.select(
        "dong_code", "dong_name", "service_type", "sales_amount", "service_rank"
    ).orderBy("dong_code", "service_rank")


def top_service_lists(service_mix: DataFrame, n: int = 5, skip_blank: bool = False) -> DataFrame:
    """Per dong, its service types ranked 1..n joined with ``'; '`` in rank order."""
    rows = service_mix.where(F.col("service_rank") <= n)
    if skip_blank:
        rows = rows.where(F.coalesce(F.trim(F.col("service_type")), F.lit("")) != F.lit(""))
    return rows.groupBy("dong_code").agg(
        ordered_join(F.col("service_type"), F.col("service_rank")).alias("top_service_types")
    )


def key_dong_service_mix(
    service_mix: DataFrame,
    names: Sequence[str] = DEFAULT_KEY_DONGS,
    top_n: int = 5,
) -> DataFrame:
    """One report row per requested dong name, in request order.

    Dongs sharing a name are mixed, ordered by (service_rank, dong_code), and
    the first ``top_n`` services are rendered as ``'<service> <p>%'``.
    """
    require_columns(
        service_mix,
        ["dong_name", "service_type", "service_rank", "service_sales_ratio"],
        "service mix input",
    )
    spark = service_mix.sparkSession
    requested = spark.createDataFrame(
        [(i + 1, n) for i, n in enumerate(names)], "position int, dong_name string"
    )
    mix = service_mix.select(
        "dong_name",
        "service_type",
        "service_rank",
        F.col("dong_code") if "dong_code" in service_mix.columns else F.lit("").alias("dong_code"),
        "service_sales_ratio",
    )
    from pyspark.sql import Window

    w = Window.partitionBy("dong_name").orderBy("service_rank", "dong_code")
    top = mix.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= top_n)
    rendered = top.groupBy("dong_name").agg(
        ordered_join(format_share(F.col("service_type"), F.col("service_sales_ratio")), F.col("_pos"), ", ").alias(
            "service_mix"
        )
    )
    joined = requested.join(rendered, "dong_name", "left")
    return joined.select(
        "position",
        "dong_name",
        F.coalesce(F.col("service_mix"), F.lit("")).alias("service_mix"),
        F.when(F.col("service_mix").isNull(), F.lit(MISSING_DONG_NOTE))
        .otherwise(F.lit(""))
        .alias("note"),
    ).orderBy("position")
