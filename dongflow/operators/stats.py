"""Standardisation and shares within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def zscore(value: str, partition: Sequence[str]) -> Column:
    """``(v - mean) / stddev_pop`` within ``partition``.

    0.0 when the deviation is NULL or 0 (a constant or one-row group), even for
    a NULL ``v``; otherwise a NULL ``v`` gives NULL.
    """
    w = Window.partitionBy(*partition)
    v = F.col(value).cast("double")
    mean = F.avg(v).over(w)
    sd = F.stddev_pop(v).over(w)
    return F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((v - mean) / sd)


def share_of_group(value: str, partition: Sequence[str]) -> tuple[Column, Column]:
    """The group total of ``value`` and each row's share of it (NULL unless total > 0)."""
    total = F.sum(value).over(Window.partitionBy(*partition))
    share = F.when(total > 0, F.col(value).cast("double") / total.cast("double"))
    return total, share
