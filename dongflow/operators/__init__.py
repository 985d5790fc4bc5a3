"""Reusable DataFrame -> DataFrame operators.

They take keys, measures and sizes as arguments, do no I/O and never collect.
"""

from dongflow.operators.reshape import unpivot_pairs, unpivot_columns
from dongflow.operators.dedupe import first_by_order
from dongflow.operators.ranking import group_top_k, label_position, mean_rank, ntile_desc, order_by_labels, rank_desc, top_k
from dongflow.operators.stats import zscore, share_of_group
from dongflow.operators.collect import ordered_join, sorted_distinct_join, best_by
from dongflow.operators.guards import fail_if_empty, require_columns

__all__ = [
    "best_by",
    "fail_if_empty",
    "first_by_order",
    "group_top_k",
    "label_position",
    "mean_rank",
    "ntile_desc",
    "order_by_labels",
    "ordered_join",
    "rank_desc",
    "require_columns",
    "share_of_group",
    "sorted_distinct_join",
    "top_k",
    "unpivot_columns",
    "unpivot_pairs",
    "zscore",
]
