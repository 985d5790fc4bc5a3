"""Bridges, per-dong aggregates and the two analysis marts.

Facts are reduced to one grain (day or quarter x dong x slot) before they are
joined, and summed per station or market before they meet a bridge, so joins only
ever see aggregated rows. Spark broadcasts a bridge when its size check (static
estimate or AQE runtime statistics) allows, and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dongflow.functions import (
    hour_to_band,
    iso_date,
    lenient_long,
    quarter_from_code,
    quarter_from_date,
    safe_divide,
    trim_spaces,
)
from dongflow.plans import clean
from dongflow.plans.clean import ALIGHTING
from dongflow.operators import unpivot_columns, unpivot_pairs, zscore

# Grain of the quarterly mart.
MART_KEYS = ("quarter_code", "dong_code", "dong_name", "time_slot")

# The two types of day, and the grain of the mart that compares them.
WEEKDAY, WEEKEND = "weekday", "weekend"
DAY_TYPE_KEYS = ["quarter_code", "dong_code", "dong_name", "day_type"]

# The five metrics summarised per dong, in output order.
METRICS = (
    "subway_inflow",
    "living_population",
    "stay_index",
    "consumption_index",
    "conversion_score",
)


def market_dong_bridge(market_area: DataFrame) -> DataFrame:
    """Distinct (market_code, market_name, dong_code, dong_name) of the market table."""
    return market_area.select("market_code", "market_name", "dong_code", "dong_name").distinct()


def station_dong_bridge(mapping: DataFrame) -> DataFrame:
    """Distinct trimmed (station, line) -> dong rows of the station mapping."""
    return (
        mapping.select(
            trim_spaces("station_name").alias("station_name"),
            trim_spaces("line_name").alias("line_name"),
            F.col("dong_code"),
            trim_spaces("dong_name").alias("dong_name"),
            trim_spaces("source").alias("source"),
        )
        .where(
            F.col("station_name").isNotNull()
            & F.col("line_name").isNotNull()
            & F.col("dong_code").isNotNull()
        )
        .distinct()
    )


def people_by_dong_time(people: DataFrame, market_bridge: DataFrame) -> DataFrame:
    """Population summed per day, dong (each bridge spelling) and hour."""
    names = market_bridge.select("dong_code", "dong_name").distinct()
    sums = people.groupBy("base_date", "dong_code", "time_slot").agg(F.sum("living_population").alias("living_population"))
    joined = sums.join(names, "dong_code", "inner")
    return joined.groupBy(
        "base_date",
        quarter_from_date("base_date").alias("quarter_code"),
        "dong_code",
        "dong_name",
        "time_slot",
    ).agg(F.sum("living_population").alias("living_population"))


def subway_by_dong_time(subway: DataFrame, station_bridge: DataFrame) -> DataFrame:
    """Alightings summed per day, dong and slot over stations, lines and passenger types.

    Counts are summed per day, station, line and slot before the join, so the
    rows of a hot station shrink on each partition before any shuffle.
    """
    alight = subway.where(F.col("boarding_type") == F.lit(ALIGHTING))
    bridge = station_bridge.select("station_name", "line_name", "dong_code", "dong_name")
    sums = alight.groupBy("transport_date", "station_name", "line_name", "time_slot").agg(F.sum("passenger_count").alias("passenger_count"))
    joined = sums.join(bridge, ["station_name", "line_name"], "inner")
    return joined.groupBy(
        "transport_date",
        quarter_from_date("transport_date").alias("quarter_code"),
        "dong_code",
        "dong_name",
        "time_slot",
    ).agg(F.sum("passenger_count").alias("subway_inflow"))


def subway_by_dong_time_from_raw(subway_riders: DataFrame, station_bridge: DataFrame) -> DataFrame:
    """:func:`subway_by_dong_time` of the clean subway table, computed from raw lines.

    Sums per day, station and line and the bridge join run on wide lines (20
    slot columns each), so every raw line is aggregated once instead of once per slot;
    only the per (day, dong) sums are unpivoted. Same rows and types as the
    long-form path: every group carries all 20 slots, a slot whose counts are
    all NULL sums to NULL.
    """
    cells = clean.subway_slot_cells()
    lines = clean.alighting_lines(subway_riders).select(
        iso_date("transport_date").alias("transport_date"),
        trim_spaces("line_name").alias("line_name"),
        trim_spaces("station_name").alias("station_name"),
        *[value.alias(f"_slot{i}") for i, (_, value) in enumerate(cells)],
    )
    bridge = station_bridge.select("station_name", "line_name", "dong_code", "dong_name")
    slots = [F.sum(f"_slot{i}").alias(f"_slot{i}") for i in range(len(cells))]
    per_station = lines.groupBy("transport_date", "station_name", "line_name").agg(*slots)
    joined = per_station.join(bridge, ["station_name", "line_name"], "inner")
    sums = joined.groupBy(
        "transport_date",
        quarter_from_date("transport_date").alias("quarter_code"),
        "dong_code",
        "dong_name",
    ).agg(*slots)
    return unpivot_columns(
        sums,
        ["transport_date", "quarter_code", "dong_code", "dong_name"],
        [(label, F.col(f"_slot{i}")) for i, (label, _) in enumerate(cells)],
        "time_slot",
        "subway_inflow",
    )


def sales_by_dong_time(sales: DataFrame, market_bridge: DataFrame) -> DataFrame:
    """Sales amount and count per quarter, dong and band; each bridge row takes the full amount."""
    bridge = market_bridge.select("market_code", "dong_code", "dong_name")
    per_market = sales.groupBy("quarter_code", "market_code", "time_slot").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("sales_count").alias("sales_count")
    )
    joined = per_market.join(bridge, "market_code", "inner")
    return joined.groupBy("quarter_code", "dong_code", "dong_name", "time_slot").agg(
        F.sum("sales_amount").alias("sales_amount"),
        F.sum("sales_count").alias("sales_count"),
    )


def sales_by_dong_time_from_raw(market_sales: DataFrame, market_bridge: DataFrame) -> DataFrame:
    """:func:`sales_by_dong_time` of the clean sales table, computed from raw rows.

    As for ridership, the bridge join and the sums run on wide rows (six bands
    of amount and count), and only the per (quarter, dong) sums are unpivoted.
    """
    cells = clean.sales_band_cells()
    rows = clean.sales_lines(market_sales).select(
        quarter_from_code("quarter_code_raw").alias("quarter_code"),
        F.col("market_code"),
        *[
            col
            for i, (_, amount, count) in enumerate(cells)
            for col in (amount.alias(f"_amount{i}"), count.alias(f"_count{i}"))
        ],
    )
    bridge = market_bridge.select("market_code", "dong_code", "dong_name")
    bands = [F.sum(f"_{what}{i}").alias(f"_{what}{i}") for i in range(len(cells)) for what in ("amount", "count")]
    joined = rows.groupBy("quarter_code", "market_code").agg(*bands).join(bridge, "market_code", "inner")
    sums = joined.groupBy("quarter_code", "dong_code", "dong_name").agg(*bands)
    return unpivot_pairs(
        sums,
        ["quarter_code", "dong_code", "dong_name"],
        [(label, F.col(f"_amount{i}"), F.col(f"_count{i}")) for i, (label, _, _) in enumerate(cells)],
        "time_slot",
        "sales_amount",
        "sales_count",
    )


def analysis_mart_daily(people_agg: DataFrame, subway_agg: DataFrame) -> DataFrame:
    """Hourly population beside hourly alightings per day and dong, with the stay index."""
    p = people_agg.alias("p")
    s = subway_agg.select(
        F.col("transport_date"), F.col("dong_code").alias("s_dong"), F.col("time_slot").alias("s_slot"),
        "subway_inflow",
    )
    joined = p.join(
        s,
        (F.col("p.base_date") == s.transport_date)
        & (F.col("p.dong_code") == s.s_dong)
        & (F.col("p.time_slot") == s.s_slot),
        "inner",
    )
    return joined.select(
        F.col("p.base_date").alias("base_date"),
        F.col("p.quarter_code").alias("quarter_code"),
        F.col("p.dong_code").alias("dong_code"),
        F.col("p.dong_name").alias("dong_name"),
        F.col("p.time_slot").alias("time_slot"),
        F.col("subway_inflow"),
        F.col("p.living_population").alias("living_population"),
        safe_divide(F.col("p.living_population"), F.col("subway_inflow")).alias("stay_index"),
    )


def _band_means(df: DataFrame, value: str) -> DataFrame:
    banded = df.select(
        "quarter_code", "dong_code", "dong_name", hour_to_band("time_slot").alias("time_slot"), value
    ).where(F.col("time_slot").isNotNull())
    return banded.groupBy(*MART_KEYS).agg(F.avg(value).alias(value))


def analysis_mart_quarter(
    people_agg: DataFrame, subway_agg: DataFrame, sales_agg: DataFrame
) -> DataFrame:
    """Quarter x dong x band: mean inflow and population, sales, indices and score.

    Hours are averaged into bands first; the three signals are then inner
    joined on the mart grain, so only bands present in all three survive.
    z-scores are taken per (quarter, band) after the joins.
    """
    people_band = _band_means(people_agg, "living_population")
    subway_band = _band_means(subway_agg, "subway_inflow")
    keys = list(MART_KEYS)
    joined = subway_band.join(people_band, keys, "inner").join(
        sales_agg.select(*keys, "sales_amount", "sales_count"), keys, "inner"
    )
    part = ["quarter_code", "time_slot"]
    score = zscore("subway_inflow", part) + zscore("living_population", part) + zscore(
        "sales_amount", part
    )
    return joined.select(
        *keys,
        F.col("subway_inflow").cast("double").alias("subway_inflow"),
        F.col("living_population").cast("double").alias("living_population"),
        F.col("sales_amount"),
        F.col("sales_count"),
        safe_divide(F.col("living_population"), F.col("subway_inflow")).alias("stay_index"),
        safe_divide(F.col("sales_amount"), F.col("living_population")).alias("consumption_index"),
        score.alias("conversion_score"),
    )


def _day_type_means(sums: DataFrame, date: str, value: str) -> DataFrame:
    """Mean of the hours from 6 to midnight per quarter, dong and type of day."""
    day_type = F.when(F.dayofweek(date).isin(1, 7), WEEKEND).otherwise(WEEKDAY)
    typed = sums.where(F.col("time_slot").isin([f"{hour:02d}" for hour in range(6, 24)])).withColumn("day_type", day_type)
    return typed.groupBy(*DAY_TYPE_KEYS).agg(F.avg(value).cast("double").alias(value))


def day_type_mart(people_agg: DataFrame, subway_agg: DataFrame, market_sales: DataFrame, market_bridge: DataFrame) -> DataFrame:
    """Quarter x dong x weekday or weekend: mean inflow and population, sales a day, indices and score.

    Sales are delivered as one sum per quarter for all weekdays and one for all weekend days, so
    they are divided by the calendar days of that type, whether the other feeds cover them or
    not. Holidays count as the day of the week they fall on.
    """
    amounts = {WEEKDAY: "weekday_sales_amount", WEEKEND: "weekend_sales_amount"}
    per_market = clean.sales_lines(market_sales).groupBy(quarter_from_code("quarter_code_raw").alias("quarter_code"), "market_code").agg(
        *[F.sum(lenient_long(name)).alias(name) for name in amounts.values()]
    )
    per_dong = per_market.join(market_bridge.select("market_code", "dong_code", "dong_name"), "market_code").groupBy("quarter_code", "dong_code", "dong_name").agg(
        *[F.sum(name).alias(name) for name in amounts.values()]
    )
    sold = unpivot_columns(per_dong, ["quarter_code", "dong_code", "dong_name"], [(t, F.col(name)) for t, name in amounts.items()], "day_type", "sales_amount")

    joined = _day_type_means(subway_agg, "transport_date", "subway_inflow").join(_day_type_means(people_agg, "base_date", "living_population"), DAY_TYPE_KEYS).join(sold, DAY_TYPE_KEYS)
    first = F.make_date(F.substring("quarter_code", 1, 4).cast("int"), F.substring("quarter_code", 6, 1).cast("int") * 3 - 2, F.lit(1))
    dates = F.sequence(first, F.date_sub(F.add_months(first, 3), 1))
    days = F.size(F.filter(dates, lambda day: F.dayofweek(day).isin(1, 7) == (F.col("day_type") == WEEKEND)))
    daily = joined.withColumn("sales_per_day", safe_divide(F.col("sales_amount"), days))
    part = ["quarter_code", "day_type"]
    return daily.select(
        *DAY_TYPE_KEYS, "subway_inflow", "living_population", "sales_amount", "sales_per_day",
        safe_divide(F.col("living_population"), F.col("subway_inflow")).alias("stay_index"),
        safe_divide(F.col("sales_per_day"), F.col("living_population")).alias("consumption_index"),
        (zscore("subway_inflow", part) + zscore("living_population", part) + zscore("sales_per_day", part)).alias("conversion_score"),
    )
