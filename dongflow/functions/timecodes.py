"""Quarter codes and the mapping from hours to sales time bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edges of the six sales time bands, in hours; bands are half open [lo, hi).
BAND_EDGES = (0, 6, 11, 14, 17, 21, 24)

# Labels of the six sales time bands, in time order.
BANDS = ("00_06", "06_11", "11_14", "14_17", "17_21", "21_24")

# The late-evening band used by night-time measures.
NIGHT_BAND = "21_24"


def quarter_from_date(c: Column | str) -> Column:
    """``2025-04-01`` -> ``'2025Q2'``; NULL stays NULL."""
    d = F.col(c) if isinstance(c, str) else c
    return F.concat(F.year(d).cast("string"), F.lit("Q"), F.quarter(d).cast("string"))


def quarter_from_code(c: Column | str) -> Column:
    """``'20251'`` -> ``'2025Q1'`` without validation (``'2025'`` -> ``'2025Q'``)."""
    s = F.col(c) if isinstance(c, str) else c
    return F.concat(F.substring(s, 1, 4), F.lit("Q"), F.substring(s, 5, 1))


def hour_to_band(c: Column | str) -> Column:
    """Map a slot that reads as an integer hour to its sales band, else NULL.

    Slots such as ``'00_06'`` or ``'24_after'`` do not read as an integer and
    map to no band. The hour is parsed once and looked up in a 24-entry map
    built from :data:`BAND_EDGES`.
    """
    if isinstance(c, str):
        entries = ", ".join(
            f"{hour}, '{label}'"
            for lo, hi, label in zip(BAND_EDGES[:-1], BAND_EDGES[1:], BANDS)
            for hour in range(lo, hi)
        )
        name = "`" + c.replace("`", "``") + "`"
        return F.expr(
            f"try_element_at(map({entries}), CASE WHEN {name} RLIKE "
            r"'^\\s*[+-]?[0-9]{1,9}\\s*$' "
            f"THEN try_cast({name} as int) END)"
        )
    s = F.col(c) if isinstance(c, str) else c
    # The digit check keeps the cast from failing (and from raising and
    # catching an exception per row) on labels such as '00_06'.
    h = F.when(s.rlike(r"^\s*[+-]?[0-9]{1,9}\s*$"), s.try_cast("int"))
    pairs = []
    for lo, hi, label in zip(BAND_EDGES[:-1], BAND_EDGES[1:], BANDS):
        for hour in range(lo, hi):
            pairs += [F.lit(hour), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), h)
