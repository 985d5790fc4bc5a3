"""Checks that fail a job instead of letting it write a wrong result."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fail_if_empty(df: DataFrame, message: str) -> DataFrame:
    """Return ``df`` unchanged, but make its evaluation fail when it has no rows.

    The check is lazy: a one-row count guard is unioned in and filtered away,
    raising ``message`` only when the count is zero. Its columns raise as well,
    so that a filter on them (such as ``IS NOT NULL``) cannot remove the check.
    The guarded frame is evaluated twice, so use it on small dimension tables.
    """
    empty = F.col("_n") == 0
    guard = (
        df.agg(F.count(F.lit(1)).alias("_n"))
        .where(F.when(empty, F.raise_error(F.lit(message))).otherwise(F.lit(False)))
        .select(*[F.when(empty, F.raise_error(F.lit(message)).cast(f.dataType)).alias(f.name) for f in df.schema.fields])
    )
    return df.unionByName(guard)


def require_columns(df: DataFrame, needed: Iterable[str], what: str) -> None:
    """Raise ``ValueError`` naming the columns of ``needed`` that ``df`` lacks."""
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
