"""Quarter-by-quarter loads and incremental refresh of the quarterly mart.

A :class:`QuarterTable` is a Parquet table partitioned by ``quarter_code``
where every load replaces whole quarters. A load writes its rows into a fresh
folder and then commits a small marker naming the quarters it replaces; the
table is, per quarter, the newest committed load. So a load is all-or-nothing
(an interrupted one has no marker and is never read), reloading a quarter is
harmless, and earlier loads are never modified.

:class:`MartRefresher` lands fact batches in folders by quarter, takes from these folders which
quarters they touch, reads only those folders again, recomputes the quarterly mart for those quarters only (z-scores depend
only on rows of the same quarter and band) and commits them as one load, so
rows of touched quarters are inserted, updated or deleted and other quarters
stay as they are.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.functions import iso_date, quarter_from_code, quarter_from_date, strict_compact_date
from dongflow.plans import clean
from dongflow.plans.layers import Layers
from dongflow.sources import runs, storage
from dongflow.sources.feeds import FEED_SCHEMAS, Feeds

_COMMITTED = "_committed"
_REFRESHED = "_refreshed"
_QUARTER = "landed_quarter"  # the partition column of landed facts


class QuarterTable:
    """A Parquet table whose loads replace whole quarters atomically."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _markers(self) -> list[tuple[str, list[str]]]:
        names = storage.list_names(self.spark, f"{self.root}/{_COMMITTED}")
        out = []
        for name in names:
            body = json.loads(storage.read_text_file(self.spark, f"{self.root}/{_COMMITTED}/{name}"))
            out.append((body["load_dir"], body["quarters"]))
        return out

    def current(self) -> dict[str, str]:
        """quarter_code -> folder of the newest committed load holding it."""
        latest: dict[str, str] = {}
        for load_dir, quarters in self._markers():
            for q in quarters:
                latest[q] = load_dir
        return latest

    def write_uncommitted(self, rows: DataFrame) -> str:
        """Write a load's rows without committing it; returns the load folder."""
        load_id, load_dir = runs.start_run(self.spark, f"{self.root}/loads")
        rows.write.partitionBy("quarter_code").parquet(load_dir)
        return load_dir

    def commit(self, load_dir: str, quarters: Iterable[str]) -> None:
        body = json.dumps({"load_dir": load_dir, "quarters": list(quarters)})
        name = load_dir.rsplit("run=", 1)[-1]
        storage.write_text_file(self.spark, f"{self.root}/{_COMMITTED}/{name}", body)

    def load(self, rows: DataFrame, quarters: Iterable[str] | None = None) -> list[str]:
        """Replace the quarters in ``quarters`` (default: those present in ``rows``)."""
        load_dir = self.write_uncommitted(rows)
        if quarters is None:
            quarters = [r[0] for r in self._load(load_dir).select("quarter_code").distinct().collect()]
        quarters = sorted(set(quarters), key=lambda q: (q is not None, q))
        self.commit(load_dir, quarters)
        return quarters

    def _load(self, load_dir: str) -> DataFrame:
        """A load's rows; Spark reads the quarter from the partition names, always as text."""
        return self.spark.read.schema(self.schema).parquet(load_dir)

    def read(self) -> DataFrame:
        """The current table: per quarter, the rows of its newest committed load."""
        held: dict[str, list[str | None]] = {}
        for quarter, load_dir in self.current().items():
            held.setdefault(load_dir, []).append(quarter)
        cols = [c.split()[0] for c in self.schema.split(", ")]
        table = self.spark.createDataFrame([], self.schema)
        for load_dir, quarters in sorted(held.items()):
            wanted = F.col("quarter_code").isin([q for q in quarters if q is not None])
            if None in quarters:
                wanted = F.col("quarter_code").isNull() | wanted
            table = table.unionByName(self._load(load_dir).where(wanted).select(*cols))
        return table


CLEAN_SALES_SCHEMA = (
    "quarter_code string, market_code string, market_name string, service_type string, "
    "time_slot string, sales_amount bigint, sales_count bigint"
)

MART_SCHEMA = (
    "quarter_code string, dong_code string, dong_name string, time_slot string, "
    "subway_inflow double, living_population double, sales_amount bigint, sales_count bigint, "
    "stay_index double, consumption_index double, conversion_score double"
)


def load_sales_deliveries(table: QuarterTable, deliveries: Iterable[DataFrame]) -> list[str]:
    """Clean raw sales deliveries loaded together and replace the quarters they contain."""
    raw = reduce(DataFrame.unionByName, list(deliveries))
    return table.load(clean.clean_market_sales(raw))


# Fact feeds and the expression giving the quarter each raw row belongs to.
FACT_QUARTER = {
    "living_people": lambda: quarter_from_date(strict_compact_date("base_date_id")),
    "subway_riders": lambda: quarter_from_date(iso_date("transport_date")),
    "market_sales": lambda: quarter_from_code("quarter_code_raw"),
}


class MartRefresher:
    """Lands fact batches and keeps a quarterly mart current, quarter by quarter.

    Dimension feeds (markets, stations, geocoder replies) come from
    ``dimensions``; a change there affects every quarter and calls for a full
    reload with :meth:`refresh` over all quarters.
    """

    def __init__(self, spark: SparkSession, root: str, dimensions: Feeds):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dimensions = dimensions
        self.mart = QuarterTable(spark, f"{self.root}/mart", MART_SCHEMA)

    def _landed_batches(self) -> dict[str, str]:
        out = {}
        for name in storage.list_names(self.spark, f"{self.root}/raw/{_COMMITTED}"):
            out[name] = storage.read_text_file(self.spark, f"{self.root}/raw/{_COMMITTED}/{name}")
        return out

    def land(self, batch_id: str, facts: Mapping[str, DataFrame]) -> None:
        """Store a batch of raw fact rows once; landing the same batch again does nothing."""
        if batch_id in self._landed_batches():
            return
        run_id, run_dir = runs.start_run(self.spark, f"{self.root}/raw/batches")
        for feed, df in facts.items():
            df.withColumn(_QUARTER, FACT_QUARTER[feed]()).write.partitionBy(_QUARTER).parquet(f"{run_dir}/{feed}")
        storage.write_text_file(self.spark, f"{self.root}/raw/{_COMMITTED}/{batch_id}", run_dir)

    def touched_quarters(self, batch_id: str) -> list[str]:
        """Quarters that a landed batch can change, as its folders name them; no column is read."""
        folder = self._landed_batches()[batch_id]
        found = set()
        for feed in storage.list_names(self.spark, folder):
            landed = self.spark.read.schema(f"{FEED_SCHEMAS[feed]}, {_QUARTER} string").parquet(f"{folder}/{feed}")
            found.update(r[0] for r in landed.select(_QUARTER).distinct().collect())
        return sorted(found - {None})

    def landed_feed(self, feed: str, quarters: Iterable[str]) -> DataFrame:
        """All landed rows of ``quarters``; the files of other quarters are not read."""
        schema = FEED_SCHEMAS[feed]
        dirs = [d for d in self._landed_batches().values() if storage.path_exists(self.spark, f"{d}/{feed}")]
        if not dirs:
            return self.spark.createDataFrame([], schema)
        landed = self.spark.read.schema(f"{schema}, {_QUARTER} string")
        batches = [landed.parquet(f"{d}/{feed}").where(F.col(_QUARTER).isin(list(quarters))) for d in dirs]
        return reduce(DataFrame.unionByName, batches).drop(_QUARTER)

    def refresh(self, quarters: Iterable[str]) -> list[str]:
        """Recompute the mart for ``quarters`` from all their landed rows and commit it."""
        quarters = sorted(set(quarters))
        facts = {feed: self.landed_feed(feed, quarters) for feed in FACT_QUARTER}
        feeds = Feeds(
            self.spark,
            None,
            market_areas=self.dimensions.market_areas,
            station_list=self.dimensions.station_list,
            geocode_replies=self.dimensions.geocode_replies,
            dong_shapes=self.dimensions.dong_shapes,
            **facts,
        )
        mart = Layers(feeds).analysis_mart_quarter.where(F.col("quarter_code").isin(quarters))
        return self.mart.load(mart, quarters)

    def apply_batch(self, batch_id: str, facts: Mapping[str, DataFrame]) -> list[str]:
        """Land a batch and refresh the quarters it touches; safe to repeat after a stop.

        Each step is noted when it is done, so a repeated batch only does what a stop left open.
        """
        self.land(batch_id, facts)
        quarters = self.touched_quarters(batch_id)
        if batch_id not in storage.list_names(self.spark, f"{self.root}/raw/{_REFRESHED}"):
            self.refresh(quarters)
            storage.write_text_file(self.spark, f"{self.root}/raw/{_REFRESHED}/{batch_id}", "")
        return quarters
