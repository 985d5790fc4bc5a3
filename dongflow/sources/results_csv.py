"""Result tables as headed CSV: the sink, the typed read-back and single files.

Writer and reader agree on one dialect: comma separated, a header row, ``"``
quoting with ``""`` escapes, only where a field needs it, NULL as an empty
field, padding kept. Reading back matches columns by header name, turns
numbers that do not parse into NULL and NULL text into ``''``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from dongflow.sources import storage

_WRITE_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_result_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` as a headed CSV folder (the folder must not exist yet)."""
    df.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(folder)


def read_result_csv(
    spark: SparkSession, folder: str, schema: StructType | str, missing: str = "error"
) -> DataFrame:
    """Read a headed CSV result back as a typed table.

    ``missing`` is ``'error'`` (a missing folder raises) or ``'empty'`` (it
    gives an empty table of ``schema``).
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not storage.path_exists(spark, folder):
        if missing == "empty":
            return spark.createDataFrame([], schema)
        raise FileNotFoundError(f"result folder not found: {folder}")
    raw = spark.read.options(**_READ_OPTIONS).csv(folder)
    absent = [f.name for f in schema.fields if f.name not in raw.columns]
    if absent:
        raise ValueError(f"{folder}: header lacks column(s) {', '.join(absent)}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            cols.append(F.coalesce(c, F.lit("")).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def write_single_csv(
    df: DataFrame, path: str, order_by: Sequence[str | Column] = (), bom: bool = False
) -> None:
    """Write a report-sized result as exactly one CSV file at ``path``.

    The rows go through one task (``coalesce(1)``), so use it only for
    bounded report tables. That task sorts them by ``order_by``. With ``bom`` the file starts with a UTF-8
    byte-order mark (carried by the first header name).
    """
    spark = df.sparkSession
    out = df
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, "﻿" + first)
    out = out.coalesce(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    staging = f"{path}.parts-{storage.new_run_id()}"
    out.write.mode("errorifexists").options(**_WRITE_OPTIONS).csv(staging)
    parts = storage.list_files(spark, staging, ".csv")
    if len(parts) != 1:
        raise IOError(f"expected one part file in {staging}, found {len(parts)}")
    if storage.path_exists(spark, path):
        raise FileExistsError(f"{path} exists; write single files into a fresh folder")
    storage.rename(spark, parts[0], path)
    storage.delete_own(spark, staging)
