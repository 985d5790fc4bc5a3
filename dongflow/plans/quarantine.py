"""Setting aside the raw rows that cleaning drops or strips of a value.

A column is at fault when cleaning needs it and reads it as null, or when it holds text that
should be a number and is not. The quarantined rows keep all their raw columns, so that they
can be corrected and delivered again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dongflow.functions import iso_date, lenient_double, lenient_long, strict_compact_date, trim_spaces
from dongflow.plans.audits import NATURAL_KEYS, RAW_COLUMNS_READ
from dongflow.plans.clean import ALIGHTING
from dongflow.sources import runs

# Columns without which cleaning drops a row, and how it reads them.
REQUIRED = {
    "living_people": {"base_date_id": strict_compact_date, "dong_code": F.col},
    "subway_riders": {"transport_date": iso_date, "station_name": F.col},
    "market_sales": {"quarter_code_raw": F.col, "market_code": F.col},
    "market_areas": {"market_code": F.col, "dong_code": F.col},
    "station_list": {"station_name": F.col},
}


def _names(faults: dict[str, Column]) -> Column:
    """The names whose condition holds, as an array."""
    return F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in sorted(faults.items())]))


def faulty_rows(table: str, rows: DataFrame) -> DataFrame:
    """The rows of a raw feed with a column at fault, all columns kept.

    Adds ``problem_columns`` (ascending, joined with '; '), ``outcome`` (``dropped`` or
    ``kept``) and ``row_key``, the feed's natural key as delivered. Of the ridership feed only
    alightings are checked, as cleaning reads no others.
    """
    required = {name: read(name).isNull() for name, read in REQUIRED[table].items()}
    numbers = {name: (F.trim(F.col(name)) != "") & parse(name).isNull() for name, parse in RAW_COLUMNS_READ[table] if parse in (lenient_double, lenient_long)}
    checked = rows.where(trim_spaces("boarding_type") == ALIGHTING) if table == "subway_riders" else rows
    keys = [F.coalesce(F.col(k), F.lit("")) for k in NATURAL_KEYS[table][0]]
    found = checked.withColumns({"_problems": _names(required | numbers), "outcome": F.when(reduce(Column.__or__, required.values()), "dropped").otherwise("kept")})
    return found.where(F.size("_problems") > 0).withColumns({"problem_columns": F.array_join("_problems", "; "), "row_key": F.concat_ws("|", *keys)}).drop("_problems")


def quarantine_rows(feeds, job_root: str) -> DataFrame:
    """Write the faulty rows of all five feeds, one table each, and return what is wrong with them.

    The tables stand in a new run folder under ``job_root``, published once all are written.
    """
    spark = feeds.spark
    run_id, run_dir = runs.start_run(spark, job_root)
    for table in REQUIRED:
        faulty_rows(table, feeds.table(table)).write.parquet(f"{run_dir}/{table}")
    runs.complete_run(spark, job_root, run_id)
    columns = ["row_key", "problem_columns", "outcome"]
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{run_dir}/{table}").select(F.lit(table).alias("table_name"), *columns) for table in REQUIRED])
