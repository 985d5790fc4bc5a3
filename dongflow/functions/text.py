"""Text helpers for report columns."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def composed(name: str) -> Column:
    """Column ``name`` in Unicode normal form C. Runs in Python: meant for few distinct names."""

    @F.pandas_udf("string")
    def nfc(names: pd.Series) -> pd.Series:
        return names.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))

    return nfc(name)


def label_lookup(c: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its display label; unknown codes pass through unchanged."""
    pairs = []
    for k, v in labels.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), c)


def format_percent_1(ratio: Column) -> Column:
    """``ratio * 100`` with one decimal, half-even on the exact binary value.

    A NULL ratio prints ``'nan'``.
    """
    pct = ratio.cast("double") * F.lit(100.0)
    return F.coalesce(F.regexp_replace(F.format_number(pct, 1), ",", ""), F.lit("nan"))


def format_share(name: Column, ratio: Column) -> Column:
    """Render one ``'<name> <p>%'`` item of a share list."""
    return F.concat(name, F.lit(" "), format_percent_1(ratio), F.lit("%"))
