"""Clean layer: typed, renamed and reshaped copies of the raw feeds.

Text cells are parsed leniently (bad values become NULL), names are trimmed of
blanks, and the hour and band columns are unpivoted to long form. Filters run
before the unpivots so the reshape only touches rows that are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.functions import (
    iso_date,
    lenient_double,
    lenient_long,
    quarter_from_code,
    strict_compact_date,
    trim_spaces,
)
from dongflow.functions.timecodes import BANDS
from dongflow.operators import first_by_order, unpivot_columns, unpivot_pairs

# Boarding type value that marks alightings in the subway feed.
ALIGHTING = "하차"

# Boarding type value that marks boardings.
BOARDING = "승차"

# Subway hour slots and the raw column each is read from, in time order.
SUBWAY_SLOTS = (
    [("00_06", "count_before_06")]
    + [(f"{h:02d}", f"count_{h:02d}_{h + 1:02d}") for h in range(6, 24)]
    + [("24_after", "count_after_24")]
)

# Sales bands and their (amount, count) raw columns.
SALES_BAND_COLUMNS = [(b, f"sales_amount_{b}", f"sales_count_{b}") for b in BANDS]

_MAX_LONG = 9223372036854775807


def clean_market_area(market_areas: DataFrame) -> DataFrame:
    """Typed market-to-dong rows; keeps repeats and markets listed under two dongs."""
    return market_areas.where(
        F.col("market_code").isNotNull() & F.col("dong_code").isNotNull()
    ).select(
        F.col("market_code"),
        trim_spaces("market_name").alias("market_name"),
        F.col("dong_code"),
        trim_spaces("dong_name").alias("dong_name"),
        lenient_double("area_size").alias("area_size"),
        lenient_double("x_coord").alias("x_coord"),
        lenient_double("y_coord").alias("y_coord"),
    )


def typed_people(living_people: DataFrame) -> DataFrame:
    """Typed hourly population of all dongs; rows without a date or a dong are dropped."""
    return living_people.select(
        strict_compact_date("base_date_id").alias("base_date"),
        F.lpad(F.col("hour_code"), 2, "0").alias("time_slot"),
        F.col("dong_code"),
        lenient_double("total_living_population").alias("living_population"),
    ).where(F.col("base_date").isNotNull() & F.col("dong_code").isNotNull())


def _in_market_dongs(rows: DataFrame, market_area: DataFrame) -> DataFrame:
    """Rows of dongs that have a market; a left semi join, so rows never multiply."""
    return rows.join(market_area.select("dong_code").distinct(), "dong_code", "left_semi")


def people_lines(living_people: DataFrame, market_area: DataFrame) -> DataFrame:
    """Raw population rows that the clean layer keeps, with all their columns."""
    return _in_market_dongs(living_people.where(strict_compact_date("base_date_id").isNotNull()), market_area)


def clean_people(living_people: DataFrame, market_area: DataFrame) -> DataFrame:
    """Typed hourly population, only for dongs that have at least one market."""
    return _in_market_dongs(typed_people(living_people), market_area).select(
        "base_date", "time_slot", "dong_code", "living_population"
    )


def subway_lines(subway_riders: DataFrame, *boarding_types: str) -> DataFrame:
    """Raw subway lines of the given types that have a date and a station name."""
    return subway_riders.where(
        iso_date("transport_date").isNotNull()
        & trim_spaces("station_name").isNotNull()
        & trim_spaces("boarding_type").isin(*boarding_types)
    )


def alighting_lines(subway_riders: DataFrame) -> DataFrame:
    """Raw subway lines that the clean layer keeps: dated, named alightings."""
    return subway_lines(subway_riders, ALIGHTING)


def subway_slot_cells() -> list[tuple[str, Column]]:
    """(slot label, parsed count) for the 20 hour columns of a raw subway line."""
    return [(slot, lenient_long(col)) for slot, col in SUBWAY_SLOTS]


def clean_subway(subway_riders: DataFrame) -> DataFrame:
    """Alightings in long form: 20 slot rows per kept raw line, NULL counts kept."""
    keep = [
        iso_date("transport_date").alias("transport_date"),
        trim_spaces("line_name").alias("line_name"),
        trim_spaces("station_name").alias("station_name"),
        trim_spaces("boarding_type").alias("boarding_type"),
        trim_spaces("passenger_type").alias("passenger_type"),
    ]
    return unpivot_columns(alighting_lines(subway_riders), keep, subway_slot_cells(), "time_slot", "passenger_count")


def clean_station_master(station_list: DataFrame) -> DataFrame:
    """One typed row per (station_name, line_name): the one with the smallest id."""
    typed = station_list.select(
        trim_spaces("station_name").alias("station_name"),
        trim_spaces("line_name").alias("line_name"),
        lenient_double("latitude").alias("latitude"),
        lenient_double("longitude").alias("longitude"),
        F.col("station_id"),
    ).where(F.col("station_name").isNotNull())
    order = [
        F.coalesce(F.trim(F.col("station_id")).try_cast("bigint"), F.lit(_MAX_LONG)),
        F.col("station_id"),
    ]
    return first_by_order(typed, ["station_name", "line_name"], order, ["latitude", "longitude"])


def sales_lines(market_sales: DataFrame) -> DataFrame:
    """Raw sales rows that the clean layer keeps: those with a quarter and a market."""
    return market_sales.where(
        F.col("quarter_code_raw").isNotNull() & F.col("market_code").isNotNull()
    )


def sales_band_cells() -> list[tuple[str, Column, Column]]:
    """(band label, parsed amount, parsed count) for the six bands of a raw sales row."""
    return [(b, lenient_long(a), lenient_long(c)) for b, a, c in SALES_BAND_COLUMNS]


def clean_market_sales(market_sales: DataFrame) -> DataFrame:
    """Quarterly sales in long form: six band rows per raw row, amount and count."""
    keep = [
        quarter_from_code("quarter_code_raw").alias("quarter_code"),
        F.col("market_code"),
        trim_spaces("market_name").alias("market_name"),
        trim_spaces("service_type").alias("service_type"),
    ]
    return unpivot_pairs(
        sales_lines(market_sales), keep, sales_band_cells(), "time_slot", "sales_amount", "sales_count"
    )
