"""Raw feed folders of headed CSV files, matched by header name.

Deliveries of one feed may order their columns differently. Each file's
header line is read (one short read per file, through Hadoop), files are
grouped by header, each group is scanned with Spark's CSV reader using the
header as its schema (all text), and the groups are unioned by name. Scans
stay splittable; no value is converted.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dongflow.sources import storage

# Dialect shared with the result writer: comma, '"' quoting with '""' escapes.
RAW_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


# Catalog names of the raw deliveries and the feed whose columns each has.
DELIVERY_TABLES = {
    "raw_people": "living_people",
    "raw_subway": "subway_riders",
    "raw_market_sales": "market_sales",
    "raw_market_area": "market_areas",
    "raw_station_master": "station_list",
    "raw_station_dong_mapping": None,
}

# Columns of a delivered station mapping, which is no feed of its own.
MAPPING_SCHEMA = "station_name string, line_name string, latitude string, longitude string, dong_code string, dong_name string, source string"


def parse_header(line: str) -> list[str]:
    """Column names of a CSV header line (BOM and quotes removed)."""
    return next(csv.reader(io.StringIO(line.lstrip("﻿"))))


def check_header(header: Sequence[str], needed: Sequence[str], where: str) -> None:
    """Fail when a needed column is missing or named twice in ``header``."""
    doubled = sorted({c for c in header if header.count(c) > 1 and c in needed})
    missing = [c for c in needed if c not in header]
    if doubled or missing:
        problems = []
        if missing:
            problems.append(f"missing {', '.join(missing)}")
        if doubled:
            problems.append(f"named twice {', '.join(doubled)}")
        raise ValueError(f"{where}: header {'; '.join(problems)}")


def read_headed_csv(
    spark: SparkSession,
    folder: str,
    columns: Sequence[str],
    encoding: str = "UTF-8",
    files: Sequence[str] | None = None,
) -> DataFrame:
    """All data lines of the CSV files under ``folder`` as text columns ``columns``.

    Columns are matched by header name in every file; a file lacking a needed
    column or naming one twice fails the read. Empty fields become NULL.
    """
    paths = list(files) if files is not None else storage.list_files(spark, folder)
    if not paths:
        raise FileNotFoundError(f"no CSV files under {folder}")
    by_header: dict[tuple[str, ...], list[str]] = {}
    for p, line in zip(paths, storage.read_first_lines(spark, paths)):
        header = parse_header(line.decode(_python_codec(encoding)))
        check_header(header, columns, p)
        by_header.setdefault(tuple(header), []).append(p)
    parts = []
    for header, group in by_header.items():
        schema = ", ".join(f"`c{i}` string" for i in range(len(header)))
        df = (
            spark.read.options(**RAW_CSV_OPTIONS)
            .option("encoding", encoding)
            .option("enforceSchema", "true")
            .schema(schema)
            .csv(list(group))
        )
        parts.append(df.select(*[F.col(f"c{header.index(c)}").alias(c) for c in columns]))
    return reduce(DataFrame.unionByName, parts)


def _python_codec(java_charset: str) -> str:
    return {"MS949": "cp949", "EUC-KR": "euc_kr"}.get(java_charset.upper(), "utf-8")


def has_line_breaks(spark: SparkSession, folder: str) -> bool:
    """Whether a quoted value in the CSV files of ``folder`` may hold a line break.

    The line on which such a value begins has an odd number of quotes. All tasks share the
    scan, however large a file is.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return bool(spark.read.text(folder).agg(F.bool_or(quotes % 2 == 1)).first()[0])


def register_csv_table(
    spark: SparkSession, name: str, folder: str, schema: str, encoding: str = "UTF-8", line_breaks: bool = False
) -> DataFrame:
    """Register a folder of headed CSV files as the catalog table ``name``.

    Columns are taken by position under the declared ``schema`` (DDL) and the
    header line of every file is skipped, so SQL can scan the delivery by
    name (``SELECT ... FROM name``). The table is external: dropping or
    re-registering it never touches the files. With ``line_breaks``, quoted
    values may hold line breaks. If some do, each file is read by a single task;
    otherwise large files are shared out among tasks.
    Returns a scan of the table.
    """
    struct = spark.createDataFrame([], schema).schema
    line_breaks = line_breaks and has_line_breaks(spark, folder)
    options = {k: v for k, v in RAW_CSV_OPTIONS.items() if k != "mode"} | {"multiLine": str(line_breaks).lower()}
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(
        name, path=folder, source="csv", schema=struct, enforceSchema="true", encoding=encoding, **options
    )
    return spark.table(name)


def register_raw_feeds(spark: SparkSession, folders: dict[str, str], encoding: str = "UTF-8") -> dict[str, DataFrame]:
    """Register each raw feed folder (feed name -> folder) under its feed name and schema."""
    from dongflow.sources.feeds import FEED_SCHEMAS

    unknown = sorted(set(folders) - set(FEED_SCHEMAS))
    if unknown:
        raise ValueError(f"no declared schema for feeds: {', '.join(unknown)}")
    return {
        name: register_csv_table(spark, name, folder, FEED_SCHEMAS[name], encoding)
        for name, folder in folders.items()
    }


def register_deliveries(spark: SparkSession, folders: dict[str, str]) -> None:
    """Register the six raw deliveries (name in :data:`DELIVERY_TABLES` -> CSV folder) as tables.

    Quoted values may hold line breaks. A table of the same name is replaced.
    """
    from dongflow.sources.feeds import FEED_SCHEMAS

    for name, feed in DELIVERY_TABLES.items():
        register_csv_table(spark, name, folders[name], FEED_SCHEMAS[feed] if feed else MAPPING_SCHEMA, line_breaks=True)
