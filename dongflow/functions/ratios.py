"""Division helpers with the two NULL conventions the analyses use, and means made comparable."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is NULL or 0.

    Negative denominators divide normally.
    """
    return F.try_divide(num.cast("double"), den.cast("double"))


def positive_ratio(part: Column, total: Column) -> Column:
    """``part / total`` only when ``total`` is above 0, else NULL."""
    return F.when(total > 0, part.cast("double") / total.cast("double"))


def comparable(mean: Column) -> Column:
    """``mean`` rounded to nine places, to order rows by.

    The last digits of a mean depend on the order in which Spark adds its values, so equal
    means would otherwise differ by chance and break ties at random.
    """
    return F.round(mean, 9)
