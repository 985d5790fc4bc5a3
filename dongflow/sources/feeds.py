"""Access to the raw feeds as delivered.

Each feed is one Parquet dataset named after the raw table under a common
folder. All CSV-born columns are text; parsing happens in the clean layer.
Reads are lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# The raw tables the pipeline reads.
FEED_TABLES = (
    "subway_riders",
    "living_people",
    "market_sales",
    "market_areas",
    "station_list",
    "geocode_replies",
    "dong_shapes",
)


def _text(*names: str) -> str:
    return ", ".join(f"{n} string" for n in names)


_SUBWAY_HOURS = ["count_before_06"] + [f"count_{h:02d}_{h + 1:02d}" for h in range(6, 24)] + [
    "count_after_24"
]
_AGE_BANDS = ["0_9"] + [f"{a}_{a + 4}" for a in range(10, 70, 5)] + ["70_over"]
_SALES_SPLITS = (
    ["monthly"]
    + ["weekday", "weekend"]
    + ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
)
_TIME_BANDS = ["00_06", "06_11", "11_14", "14_17", "17_21", "21_24"]
_SALES_GROUPS = ["male", "female"] + [f"age_{a}" for a in (10, 20, 30, 40, 50)] + ["age_60_over"]

# Declared schemas of the raw feeds: every CSV-born column is text. Declaring
# them keeps the scan from inferring a schema from file footers, and makes a
# delivery with a missing column fail at read time.
FEED_SCHEMAS = {
    "subway_riders": _text(
        "row_no", "transport_date", "line_name", "station_no", "station_name",
        "boarding_type", "passenger_type", *_SUBWAY_HOURS,
    ),
    "living_people": _text(
        "base_date_id", "hour_code", "dong_code", "total_living_population",
        *[f"male_{b}" for b in _AGE_BANDS], *[f"female_{b}" for b in _AGE_BANDS],
    ),
    "market_sales": _text(
        "quarter_code_raw", "market_type_code", "market_type_name", "market_code",
        "market_name", "service_code", "service_type",
        "monthly_sales_amount", "monthly_sales_count",
        *[f"{d}_sales_amount" for d in _SALES_SPLITS[1:]],
        *[f"sales_amount_{b}" for b in _TIME_BANDS],
        *[f"{g}_sales_amount" for g in _SALES_GROUPS],
        *[f"{d}_sales_count" for d in _SALES_SPLITS[1:]],
        *[f"sales_count_{b}" for b in _TIME_BANDS],
        *[f"{g}_sales_count" for g in _SALES_GROUPS],
    ),
    "market_areas": _text(
        "market_type_code", "market_type_name", "market_code", "market_name", "x_coord",
        "y_coord", "district_code", "district_name", "dong_code", "dong_name", "area_size",
    ),
    "station_list": _text("station_id", "station_name", "line_name", "latitude", "longitude"),
    "geocode_replies": _text("station_name", "line_name", "request_x", "request_y")
    + ", status_code int, body string, fetched_at timestamp_ntz",
    "dong_shapes": "dong_code string, dong_name string, "
    "rings array<array<struct<x: double, y: double>>>",
}


class Feeds:
    """Lazily opened raw feeds under ``folder`` (``<folder>/<table>.parquet``).

    ``overrides`` replaces individual feeds by ready DataFrames, for example
    tables read from CSV or a batch of new rows.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame):
        self.spark = spark
        self.folder = folder
        self._overrides = overrides

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.folder is None:
            raise ValueError(f"no folder given and no DataFrame supplied for feed {name!r}")
        reader = self.spark.read
        if name in FEED_SCHEMAS:
            reader = reader.schema(FEED_SCHEMAS[name])
        return reader.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @cached_property
    def subway_riders(self) -> DataFrame:
        return self.table("subway_riders")

    @cached_property
    def living_people(self) -> DataFrame:
        return self.table("living_people")

    @cached_property
    def market_sales(self) -> DataFrame:
        return self.table("market_sales")

    @cached_property
    def market_areas(self) -> DataFrame:
        return self.table("market_areas")

    @cached_property
    def station_list(self) -> DataFrame:
        return self.table("station_list")

    @cached_property
    def geocode_replies(self) -> DataFrame:
        return self.table("geocode_replies")

    @cached_property
    def dong_shapes(self) -> DataFrame:
        return self.table("dong_shapes")
