"""Keep the clean population and ridership tables current as files arrive.

Each stream reads new files of a raw feed folder (Parquet with the feed's
declared schema, or headed CSV), applies exactly the clean-layer transforms
of the batch job, and appends to a Parquet table through Spark's file sink.
The sink and the checkpoint together give exactly-once output: a file is
either fully committed in the sink's log or not at all, and a restart from
the checkpoint resumes with the files not yet committed, whatever order they
arrived in and however late their dates are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dongflow.plans import clean
from dongflow.sources.csv_feeds import RAW_CSV_OPTIONS
from dongflow.sources.feeds import FEED_SCHEMAS


def _source(spark: SparkSession, feed: str, folder: str, fmt: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(FEED_SCHEMAS[feed])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fmt == "csv":
        opts = {k: v for k, v in RAW_CSV_OPTIONS.items() if k != "mode"}
        return reader.options(**opts).csv(folder)
    return reader.format(fmt).load(folder)


def _sink(df: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_people_ingest(
    spark: SparkSession,
    source_dir: str,
    market_areas: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append clean_people rows for every new population file.

    ``market_areas`` is the fixed market table; the dong filter is a
    stream-static semi join against its (small) dong codes.
    """
    raw = _source(spark, "living_people", source_dir, fmt, max_files_per_trigger)
    cleaned = clean.clean_people(raw, clean.clean_market_area(market_areas))
    return _sink(cleaned, table_dir, checkpoint_dir, available_now)


def start_subway_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    fmt: str = "parquet",
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append clean_subway rows (20 slot rows per alighting line) for every new file."""
    raw = _source(spark, "subway_riders", source_dir, fmt, max_files_per_trigger)
    return _sink(clean.clean_subway(raw), table_dir, checkpoint_dir, available_now)
