"""Column expressions used across the pipeline.

All of them build native Spark expressions, so they stay inside whole-stage
code generation and never raise under ANSI mode on malformed input.
"""

from dongflow.functions.parsing import (
    iso_date,
    lenient_double,
    lenient_long,
    strict_compact_date,
    strip_ws,
    trim_spaces,
    is_blank,
)
from dongflow.functions.timecodes import (
    BAND_EDGES,
    BANDS,
    hour_to_band,
    quarter_from_code,
    quarter_from_date,
)
from dongflow.functions.ratios import comparable, positive_ratio, safe_divide
from dongflow.functions.text import composed, format_share, label_lookup

__all__ = [
    "BAND_EDGES",
    "BANDS",
    "comparable",
    "composed",
    "format_share",
    "hour_to_band",
    "is_blank",
    "iso_date",
    "label_lookup",
    "lenient_double",
    "lenient_long",
    "positive_ratio",
    "quarter_from_code",
    "quarter_from_date",
    "safe_divide",
    "strict_compact_date",
    "strip_ws",
    "trim_spaces",
]
