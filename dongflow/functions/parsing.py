"""Lenient parsing of text cells delivered by the raw feeds.

Raw feeds keep every value as text. Counts, amounts and coordinates must be
parsed leniently: a value that does not parse becomes NULL instead of failing
the job, also with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as a general-purpose strip understands it (Unicode aware).
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql(c: str, template: str) -> Column:
    """The SQL expression ``template`` with ``{c}`` bound to column ``c``.

    Building an expression from SQL text takes one call into the JVM, where
    composing it from many ``functions`` calls takes dozens; the parsers run
    on every text column of the wide raw feeds, so plans build much faster.
    """
    return F.expr(template.replace("{c}", "`" + c.replace("`", "``") + "`"))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing blanks (U+0020 only), as SQL TRIM does."""
    return F.trim(_col(c))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, NBSP, ...)."""
    if isinstance(c, str):
        return _sql(
            c,
            r"regexp_replace({c}, '(?U)^[\\s\\x{1c}-\\x{1f}]+|[\\s\\x{1c}-\\x{1f}]+$', '')",
        )
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after stripping white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def lenient_long(c: str) -> Column:
    """Read text as a whole number.

    A fractional part is dropped (``'12.7'`` gives 12), negatives stay, and
    exponent form, thousands separators or any other text give NULL. Values
    outside the BIGINT range give NULL as well.
    """
    return _sql(
        c,
        "coalesce(try_cast({c} as bigint), CASE WHEN trim({c}) RLIKE "
        "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$' "
        "THEN try_cast(regexp_replace(regexp_replace(trim({c}), '[.].*$', ''), '^[+-]?$', '0') as bigint) END)",
    )


def lenient_double(c: str) -> Column:
    """Read text as a decimal number; anything else is NULL, and so is a number too large for a double.

    The pattern comes before the cast, so masked cells (``'*'``, ``'-'``) never reach the
    number parser.
    """
    return _sql(
        c,
        r"CASE WHEN {c} RLIKE '^\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$' "
        "AND abs(try_cast({c} as double)) < double('Infinity') THEN try_cast({c} as double) END",
    )


def strict_compact_date(c: str) -> Column:
    """Parse ``yyyyMMdd`` text; other forms and impossible dates give NULL."""
    return _sql(c, "CASE WHEN {c} RLIKE '^[0-9]{8}$' THEN try_to_date({c}, 'yyyyMMdd') END")


def iso_date(c: str) -> Column:
    """Parse ``yyyy-MM-dd`` text; other forms and impossible dates give NULL."""
    return _sql(
        c,
        "CASE WHEN {c} RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' "
        "THEN try_to_date({c}, 'yyyy-MM-dd') END",
    )
