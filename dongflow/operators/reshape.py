"""Wide-to-long reshaping of hour and band columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _project_first(df: DataFrame, keep, values) -> DataFrame:
    """Evaluate the kept columns and the cell values once per input row.

    Columns selected beside a generator are projected above it, i.e. once
    per output row; projecting them first keeps parsing at one evaluation
    per input row.
    """
    return df.select(*keep, *[v.alias(f"_cell{i}") for i, v in enumerate(values)])


def unpivot_columns(
    df: DataFrame,
    keep: Sequence[Column | str],
    cells: Sequence[tuple[str, Column]],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """One output row per input row and ``(label, value)`` cell; NULL cells stay.

    ``cells`` pairs a literal label with the expression that reads its cell, so
    parsing happens in the same projection as the reshape.
    """
    kept = _project_first(df, keep, [v for _, v in cells])
    names = [c for c in kept.columns if not c.startswith("_cell")]
    structs = [
        F.struct(F.lit(label).alias(label_col), F.col(f"_cell{i}").alias(value_col))
        for i, (label, _) in enumerate(cells)
    ]
    return kept.select(*names, F.inline(F.array(*structs)))


def unpivot_pairs(
    df: DataFrame,
    keep: Sequence[Column | str],
    cells: Sequence[tuple[str, Column, Column]],
    label_col: str,
    first_col: str,
    second_col: str,
) -> DataFrame:
    """Like :func:`unpivot_columns`, carrying two measures per label."""
    flat = [x for _, a, b in cells for x in (a, b)]
    kept = _project_first(df, keep, flat)
    names = [c for c in kept.columns if not c.startswith("_cell")]
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            F.col(f"_cell{2 * i}").alias(first_col),
            F.col(f"_cell{2 * i + 1}").alias(second_col),
        )
        for i, (label, _, _) in enumerate(cells)
    ]
    return kept.select(*names, F.inline(F.array(*structs)))
