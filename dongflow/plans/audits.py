"""Data-quality audits of the raw feeds and of rows the pipeline drops.

Each audit is one aggregation pass (or a few joins of aggregated rows); raw
rows are never collected or compared pairwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.functions import (
    composed,
    hour_to_band,
    iso_date,
    lenient_double,
    lenient_long,
    positive_ratio,
    quarter_from_code,
    quarter_from_date,
    strict_compact_date,
    strip_ws,
    trim_spaces,
)
from dongflow.operators import unpivot_columns
from dongflow.operators.collect import sorted_distinct_join
from dongflow.plans import clean
from dongflow.plans.clean import ALIGHTING, SALES_BAND_COLUMNS, SUBWAY_SLOTS

# Raw columns each cleaning job reads, with the parse that can reject a value
# (None: kept as text).
RAW_COLUMNS_READ = {
    "living_people": [
        ("base_date_id", strict_compact_date),
        ("hour_code", None),
        ("dong_code", None),
        ("total_living_population", lenient_double),
    ],
    "subway_riders": [
        ("transport_date", iso_date),
        ("line_name", None),
        ("station_name", None),
        ("boarding_type", None),
        ("passenger_type", None),
    ]
    + [(c, lenient_long) for _, c in SUBWAY_SLOTS],
    "station_list": [
        ("station_id", None),
        ("station_name", None),
        ("line_name", None),
        ("latitude", lenient_double),
        ("longitude", lenient_double),
    ],
    "market_areas": [
        ("market_code", None),
        ("market_name", None),
        ("x_coord", lenient_double),
        ("y_coord", lenient_double),
        ("dong_code", None),
        ("dong_name", None),
        ("area_size", lenient_double),
    ],
    "market_sales": [
        ("quarter_code_raw", None),
        ("market_code", None),
        ("market_name", None),
        ("service_type", None),
    ]
    + [(c, lenient_long) for _, a, b in SALES_BAND_COLUMNS for c in (a,)]
    + [(c, lenient_long) for _, a, b in SALES_BAND_COLUMNS for c in (b,)],
}

# Natural keys of the raw feeds; ``True`` marks keys compared after trimming.
NATURAL_KEYS = {
    "living_people": (["base_date_id", "hour_code", "dong_code"], False),
    "subway_riders": (
        ["transport_date", "line_name", "station_name", "boarding_type", "passenger_type"],
        True,
    ),
    "market_sales": (["quarter_code_raw", "market_code", "service_code"], False),
    "market_areas": (["market_code"], False),
    "station_list": (["station_name", "line_name"], True),
}


def raw_quality_report(feeds) -> DataFrame:
    """Per raw column read by cleaning: rows, NULLs, blanks, padded and unparsable values.

    One aggregation pass per table computes all of its columns' counts; the
    wide result is turned into one row per column with ``stack``-like inline.
    """
    parts = []
    for table, cols in RAW_COLUMNS_READ.items():
        df = feeds.table(table)
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for name, parse in cols:
            c = F.col(name)
            blank = c.isNotNull() & (F.trim(c) == F.lit(""))
            padded = c.isNotNull() & (F.trim(c) != c)
            aggs += [
                F.count_if(c.isNull()).alias(f"{name}__nulls"),
                F.count_if(blank).alias(f"{name}__blanks"),
                F.count_if(padded).alias(f"{name}__padded"),
                (
                    F.count_if(c.isNotNull() & (F.trim(c) != F.lit("")) & parse(name).isNull())
                    if parse is not None
                    else F.lit(0).cast("bigint")
                ).alias(f"{name}__unparsable"),
            ]
        wide = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(name).alias("column_name"),
                    F.col(f"{name}__nulls").alias("nulls"),
                    F.col(f"{name}__blanks").alias("blanks"),
                    F.col(f"{name}__padded").alias("padded"),
                    F.col(f"{name}__unparsable").alias("unparsable"),
                )
                for name, _ in cols
            ]
        )
        parts.append(
            wide.select(F.lit(table).alias("table_name"), F.col("_rows").alias("rows"), F.inline(rows))
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "table_name", "column_name", "rows", "nulls", "blanks", "padded", "unparsable"
    )


def duplicate_delivery_report(feeds) -> DataFrame:
    """Per raw table: rows, distinct rows, repeats and natural keys with conflicting rows."""
    parts = []
    for table, (keys, trimmed) in NATURAL_KEYS.items():
        df = feeds.table(table)
        cols = df.columns
        # Whole-row counts: group by every column (NULLs group together).
        per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
        key_exprs = [(trim_spaces(k) if trimmed else F.col(k)).alias(f"_k{i}") for i, k in enumerate(keys)]
        per_key = per_row.groupBy(*key_exprs).agg(
            F.count(F.lit(1)).alias("_variants"), F.sum("_c").alias("_rows")
        )
        summary = per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count_if(F.col("_variants") >= 2).cast("bigint").alias("key_conflicts"),
        )
        parts.append(
            summary.select(
                F.lit(table).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                "key_conflicts",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def raw_delivery_calendar(spark: SparkSession) -> DataFrame:
    """What has arrived per registered raw delivery and period, and how many days are missing.

    Reads the tables of :data:`dongflow.sources.csv_feeds.DELIVERY_TABLES` by name. Daily feeds
    are counted per month, sales per quarter, the rest as a whole; rows without a readable date
    or quarter are ``undated``. Days are grouped before months, so no set of dates is kept.
    """
    daily = {"raw_people": strict_compact_date("base_date_id"), "raw_subway": iso_date("transport_date")}
    parts = []
    for name, date in daily.items():
        days = spark.table(name).groupBy(date.alias("day")).agg(F.count("*").alias("rows"))
        months = days.groupBy(F.trunc("day", "month").alias("month")).agg(F.sum("rows").alias("rows"), F.count("day").cast("int").alias("days"))
        present = F.when(F.col("month").isNotNull(), F.col("days"))
        parts.append(months.select(
            F.lit(name).alias("table_name"), F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("undated")).alias("period"), "rows",
            present.alias("days_present"), (F.dayofmonth(F.last_day("month")) - present).alias("days_missing"),
        ))
    quarter = quarter_from_code("quarter_code_raw")
    others = {"raw_market_sales": F.when(quarter.rlike("^[0-9]{4}Q[1-4]$"), quarter).otherwise("undated")}
    for name in ("raw_market_sales", "raw_market_area", "raw_station_master", "raw_station_dong_mapping"):
        counted = spark.table(name).groupBy(others.get(name, F.lit("all")).alias("period")).agg(F.count("*").alias("rows"))
        unknown = F.lit(None).cast("int")
        parts.append(counted.select(F.lit(name).alias("table_name"), "period", "rows", unknown.alias("days_present"), unknown.alias("days_missing")))
    return reduce(DataFrame.unionByName, parts)


def unmapped_inflow_audit(subway: DataFrame, station_bridge: DataFrame, station_list: DataFrame) -> DataFrame:
    """Alightings whose (station, line) has no dong in the station bridge, summed before the join."""
    alight = subway.where(F.col("boarding_type") == F.lit(ALIGHTING))
    keys = ["station_name", "line_name"]
    sums = alight.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("passenger_count"), F.lit(0).cast("bigint")).alias("passengers"),
    )
    per_pair = sums.join(station_bridge.select(*keys), keys, "left_anti")
    listed = station_list.select(
        trim_spaces("station_name").alias("station_name"),
        trim_spaces("line_name").alias("line_name"),
    ).distinct()
    flagged = per_pair.join(
        listed.withColumn("_listed", F.lit(True)), keys, "left"
    )
    return flagged.select(
        *keys, "rows", "passengers", F.coalesce(F.col("_listed"), F.lit(False)).alias("in_station_list")
    )


def dropped_slot_audit(subway_agg: DataFrame) -> DataFrame:
    """Per dong: alightings in the slots that never reach the quarterly mart."""
    dropped = F.col("time_slot").isin("00_06", "24_after")
    per_dong = subway_agg.groupBy("dong_code").agg(
        F.coalesce(F.sum("subway_inflow"), F.lit(0).cast("bigint")).alias("total_inflow"),
        F.coalesce(
            F.sum(F.when(dropped, F.col("subway_inflow"))), F.lit(0).cast("bigint")
        ).alias("dropped_inflow"),
    )
    return per_dong.select(
        "dong_code",
        "total_inflow",
        "dropped_inflow",
        F.when(
            F.col("total_inflow") > 0, F.col("dropped_inflow") / F.col("total_inflow")
        ).alias("dropped_share"),
    )


def dong_name_mismatch_audit(subway_agg: DataFrame, market_bridge: DataFrame) -> DataFrame:
    """Geocoded dong names that no market row spells the same way for that code.

    ``near_match`` compares after NFC normalisation, white-space strip and
    ``'.'`` -> ``'·'``; the normalisation runs as a vectorised pandas UDF over
    the few distinct names only.
    """
    pairs = subway_agg.groupBy("dong_code", "dong_name").agg(F.count(F.lit(1)).alias("rows"))
    names = market_bridge.select("dong_code", "dong_name").distinct()
    codes = names.select("dong_code").distinct()
    exact = names.withColumn("_hit", F.lit(True))
    candidates = pairs.join(codes, "dong_code", "left_semi").join(
        exact, ["dong_code", "dong_name"], "left_anti"
    )
    listed = names.groupBy("dong_code").agg(
        sorted_distinct_join(F.col("dong_name")).alias("market_names"),
        F.collect_set(F.regexp_replace(strip_ws(composed("dong_name")), r"\.", "·")).alias("_norm"),
    )
    out = candidates.join(listed, "dong_code", "inner")
    norm_self = F.regexp_replace(strip_ws(composed("dong_name")), r"\.", "·")
    return out.select(
        "dong_code",
        "dong_name",
        "market_names",
        "rows",
        F.coalesce(F.array_contains(F.col("_norm"), norm_self), F.lit(False)).alias("near_match"),
    )


def market_multi_dong_audit(market_area: DataFrame, sales: DataFrame) -> DataFrame:
    """Markets listed under two or more dongs, with their sales counted once."""
    multi = (
        market_area.groupBy("market_code")
        .agg(F.array_sort(F.collect_set("dong_code")).alias("_codes"))
        .where(F.size("_codes") >= 2)
    )
    per_market = sales.groupBy("market_code").agg(F.sum("sales_amount").alias("sales_amount"))
    return multi.join(per_market, "market_code", "left").select(
        "market_code",
        F.array_join("_codes", "; ").alias("dong_codes"),
        F.size("_codes").cast("int").alias("dong_count"),
        "sales_amount",
    )


def population_dong_coverage(
    living_people: DataFrame,
    market_area: DataFrame,
    station_bridge: DataFrame,
    mart_daily: DataFrame,
    mart_quarter: DataFrame,
) -> DataFrame:
    """Per population dong code: does it have markets, stations and mart rows."""
    per_code = (
        living_people.where(F.col("dong_code").isNotNull())
        .groupBy("dong_code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.select("dong_code").distinct().withColumn(name, F.lit(True))

    flags = [
        flag(market_area, "has_market"),
        flag(station_bridge, "has_station"),
        flag(mart_daily, "in_daily_mart"),
        flag(mart_quarter, "in_quarter_mart"),
    ]
    out = per_code
    for f in flags:
        out = out.join(f, "dong_code", "left")
    return out.select(
        "dong_code",
        "rows",
        *[
            F.coalesce(F.col(c), F.lit(False)).alias(c)
            for c in ("has_market", "has_station", "in_daily_mart", "in_quarter_mart")
        ],
    )


def _signal_coverage(signal: str, sums: DataFrame, bridge: DataFrame, keys: list[str], mart: DataFrame) -> DataFrame:
    """What of ``sums`` (rows and amount per quarter, band and ``keys``) has a dong, and what is in the mart."""
    cells = mart.select("quarter_code", "time_slot", "dong_code", "dong_name").distinct()
    held = bridge.select(*dict.fromkeys([*keys, "dong_code", "dong_name"])).join(cells, ["dong_code", "dong_name"])
    held = held.select("quarter_code", "time_slot", *keys).distinct().withColumn("held", F.lit(True))
    placed = bridge.select(*keys).distinct().withColumn("placed", F.lit(True))
    marked = sums.join(placed, keys, "left").join(held, ["quarter_code", "time_slot", *keys], "left")
    stages = {"delivered": F.lit(True), "placed": F.col("placed"), "mart": F.col("held")}
    nothing = F.lit(0)
    return marked.groupBy(F.lit(signal).alias("signal"), "quarter_code").agg(
        *[F.sum(F.when(kept, F.col("rows")).otherwise(nothing)).alias(f"{stage}_rows") for stage, kept in stages.items()],
        *[
            F.sum(F.when(kept, F.coalesce(F.col("amount").cast("double"), nothing)).otherwise(nothing)).alias("in_mart" if stage == "mart" else stage)
            for stage, kept in stages.items()
        ],
    )


def mart_signal_coverage(
    living_people: DataFrame, subway_riders: DataFrame, market_sales: DataFrame, market_bridge: DataFrame, station_bridge: DataFrame, mart: DataFrame
) -> DataFrame:
    """How much of the delivered population, alightings and sales the quarterly mart still holds.

    Per signal and quarter: all cleaned rows, those that a bridge gives a dong, and those whose
    quarter, band and dong (under one of its spellings) have a row in ``mart``. A row counts once
    per stage however many dongs it has. Feeds are summed per place before they meet a bridge.
    """
    measures = [F.count("*").alias("rows"), F.sum("amount").alias("amount")]
    people = clean.typed_people(living_people).select(
        quarter_from_date("base_date").alias("quarter_code"), hour_to_band("time_slot").alias("time_slot"), "dong_code", F.col("living_population").alias("amount")
    ).groupBy("quarter_code", "time_slot", "dong_code").agg(*measures)

    slots = clean.subway_slot_cells()
    lines = clean.alighting_lines(subway_riders).select(
        quarter_from_date(iso_date("transport_date")).alias("quarter_code"), trim_spaces("station_name").alias("station_name"),
        trim_spaces("line_name").alias("line_name"), *[count.alias(f"slot{i}") for i, (_, count) in enumerate(slots)],
    )
    stations = lines.groupBy("quarter_code", "station_name", "line_name").agg(F.count("*").alias("rows"), *[F.sum(f"slot{i}").alias(f"slot{i}") for i in range(len(slots))])
    alighted = unpivot_columns(
        stations, ["quarter_code", "station_name", "line_name", "rows"], [(slot, F.col(f"slot{i}")) for i, (slot, _) in enumerate(slots)], "slot", "amount"
    ).withColumn("time_slot", hour_to_band("slot"))

    sold = clean.clean_market_sales(market_sales).withColumn("amount", F.col("sales_amount")).groupBy("quarter_code", "time_slot", "market_code").agg(*measures)
    parts = [
        _signal_coverage("living_population", people, market_bridge, ["dong_code"], mart),
        _signal_coverage("subway_inflow", alighted, station_bridge, ["station_name", "line_name"], mart),
        _signal_coverage("sales_amount", sold, market_bridge, ["market_code"], mart),
    ]
    return reduce(DataFrame.unionByName, parts).withColumn("mart_share", positive_ratio(F.col("in_mart"), F.col("delivered")))
