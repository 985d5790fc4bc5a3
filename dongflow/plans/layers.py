"""The layered tables of the preparation job, built once per feed set.

Each property is a lazy DataFrame; repeated use of one property inside a
single query reuses the same plan, so Spark can reuse its exchanges. Any layer
can be replaced by a stored table (``overrides``), which is how the analysis
job runs from the written marts instead of the raw feeds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from dongflow.plans import clean, marts, stations
from dongflow.sources.feeds import Feeds

# Tables of the preparation job, in the order they are built.
LAYER_TABLES = (
    "clean_market_area",
    "clean_people",
    "clean_subway",
    "clean_station_master",
    "clean_market_sales",
    "station_dong_mapping",
    "market_dong_bridge",
    "station_dong_bridge",
    "people_by_dong_time",
    "subway_by_dong_time",
    "sales_by_dong_time",
    "analysis_mart_daily",
    "analysis_mart_quarter",
)


class Layers:
    """Clean tables, bridges, aggregates and marts derived from :class:`Feeds`."""

    def __init__(self, feeds: Feeds, **overrides: DataFrame):
        unknown = set(overrides) - set(LAYER_TABLES)
        if unknown:
            raise ValueError(f"unknown layer(s): {sorted(unknown)}")
        self.feeds = feeds
        self._overrides = overrides

    def _get(self, name: str, build) -> DataFrame:
        return self._overrides[name] if name in self._overrides else build()

    def table(self, name: str) -> DataFrame:
        if name not in LAYER_TABLES:
            raise KeyError(name)
        return getattr(self, name)

    @cached_property
    def clean_market_area(self) -> DataFrame:
        return self._get("clean_market_area", lambda: clean.clean_market_area(self.feeds.market_areas))

    @cached_property
    def clean_people(self) -> DataFrame:
        return self._get(
            "clean_people",
            lambda: clean.clean_people(self.feeds.living_people, self.clean_market_area),
        )

    @cached_property
    def clean_subway(self) -> DataFrame:
        return self._get("clean_subway", lambda: clean.clean_subway(self.feeds.subway_riders))

    @cached_property
    def clean_station_master(self) -> DataFrame:
        return self._get(
            "clean_station_master", lambda: clean.clean_station_master(self.feeds.station_list)
        )

    @cached_property
    def clean_market_sales(self) -> DataFrame:
        return self._get(
            "clean_market_sales", lambda: clean.clean_market_sales(self.feeds.market_sales)
        )

    @cached_property
    def station_dong_mapping(self) -> DataFrame:
        return self._get(
            "station_dong_mapping",
            lambda: stations.station_dong_mapping(
                self.feeds.station_list, self.feeds.geocode_replies
            ),
        )

    @cached_property
    def market_dong_bridge(self) -> DataFrame:
        return self._get(
            "market_dong_bridge", lambda: marts.market_dong_bridge(self.clean_market_area)
        )

    @cached_property
    def station_dong_bridge(self) -> DataFrame:
        return self._get(
            "station_dong_bridge", lambda: marts.station_dong_bridge(self.station_dong_mapping)
        )

    @cached_property
    def people_by_dong_time(self) -> DataFrame:
        return self._get(
            "people_by_dong_time",
            lambda: marts.people_by_dong_time(self.clean_people, self.market_dong_bridge),
        )

    @cached_property
    def subway_by_dong_time(self) -> DataFrame:
        def build() -> DataFrame:
            if "clean_subway" in self._overrides:
                return marts.subway_by_dong_time(self.clean_subway, self.station_dong_bridge)
            # From the raw feed, aggregate wide lines before unpivoting.
            return marts.subway_by_dong_time_from_raw(self.feeds.subway_riders, self.station_dong_bridge)

        return self._get("subway_by_dong_time", build)

    @cached_property
    def sales_by_dong_time(self) -> DataFrame:
        def build() -> DataFrame:
            if "clean_market_sales" in self._overrides:
                return marts.sales_by_dong_time(self.clean_market_sales, self.market_dong_bridge)
            # From the raw feed, aggregate wide rows before unpivoting.
            return marts.sales_by_dong_time_from_raw(self.feeds.market_sales, self.market_dong_bridge)

        return self._get("sales_by_dong_time", build)

    @cached_property
    def analysis_mart_daily(self) -> DataFrame:
        return self._get(
            "analysis_mart_daily",
            lambda: marts.analysis_mart_daily(self.people_by_dong_time, self.subway_by_dong_time),
        )

    @cached_property
    def analysis_mart_quarter(self) -> DataFrame:
        return self._get(
            "analysis_mart_quarter",
            lambda: marts.analysis_mart_quarter(
                self.people_by_dong_time, self.subway_by_dong_time, self.sales_by_dong_time
            ),
        )
