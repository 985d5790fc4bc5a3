"""Ranks, top-k cuts and tiles.

Global ranks run on one-row-per-entity summaries; Spark turns a row_number
filter into a per-partition limit (``WindowGroupLimit``) before the final
single-partition window, so only k rows per partition travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _descending(metric: str | Column, tie_keys: Sequence[str]) -> list[Column]:
    value = F.col(metric) if isinstance(metric, str) else metric
    return [value.desc_nulls_last(), *[F.col(k).asc() for k in tie_keys]]


def rank_desc(metric: str | Column, tie_keys: Sequence[str], partition: Sequence[str] = ()) -> Column:
    """1, 2, ... by ``metric`` descending (NULLs last), ties by ``tie_keys`` ascending."""
    order = _descending(metric, tie_keys)
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return F.row_number().over(w).cast("int")


def mean_rank(value: str, partition: Sequence[str]) -> Column:
    """Rank by ``value`` ascending within ``partition``; equal values share the mean of their ranks.

    Values are compared to twelve digits, so that sums added in another order still tie.
    """
    same = F.format_string("%.11e", F.col(value).cast("double")).cast("double")
    below = F.rank().over(Window.partitionBy(*partition).orderBy(same))
    return below + (F.count(F.lit(1)).over(Window.partitionBy(*partition, same)) - 1) / 2


def top_k(df: DataFrame, metric: str | Column, k: int, tie_keys: Sequence[str], rank_col: str = "rank") -> DataFrame:
    """Rows with a non-NULL ``metric`` ranked globally, keeping rank <= k."""
    value = F.col(metric) if isinstance(metric, str) else metric
    ranked = df.where(value.isNotNull()).withColumn(rank_col, rank_desc(metric, tie_keys))
    return ranked.where(F.col(rank_col) <= k)


def group_top_k(
    df: DataFrame,
    group: Sequence[str],
    metric: str | Column,
    k: int,
    tie_keys: Sequence[str],
    rank_col: str = "rank",
) -> DataFrame:
    """Rank within each group by ``metric`` descending (NULLs last); keep rank <= k."""
    ranked = df.withColumn(rank_col, rank_desc(metric, tie_keys, group))
    return ranked.where(F.col(rank_col) <= k)


def ntile_desc(metric: str | Column, n: int, tie_keys: Sequence[str]) -> Column:
    """NTILE(n) over all rows by ``metric`` descending, NULLs last, ties by keys."""
    return F.ntile(n).over(Window.orderBy(*_descending(metric, tie_keys))).cast("int")


def label_position(column: str, labels: Sequence[str]) -> Column:
    """The position of ``column`` in ``labels``, from 1; NULL for NULLs and values not listed."""
    pos = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(column))
    return F.when(pos > 0, pos)


def order_by_labels(df: DataFrame, column: str, labels: Sequence[str], *then: Column) -> DataFrame:
    """Rows ordered by the position of ``column`` in ``labels``, then by ``then``.

    Values not in ``labels`` and NULLs come after all listed labels.
    """
    return df.orderBy(label_position(column, labels).asc_nulls_last(), *then)
