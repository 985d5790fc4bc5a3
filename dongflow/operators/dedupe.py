"""Keyed deduplication with an explicit, deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_by_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Keep, per key, the row that is smallest by ``order``.

    Implemented as one hash aggregate with ``min_by`` over a struct, so the
    partial aggregation collapses hot keys before the shuffle.
    """
    payload = F.struct(*[F.col(c).alias(c) for c in columns])
    ordering = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.min_by(payload, ordering).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns])
