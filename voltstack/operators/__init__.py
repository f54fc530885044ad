"""Generic DataFrame operators, parameterised by column names.

They are the building blocks of the data products in ``voltstack.plans``; each one
is a plain composition of built-in Spark operators that Catalyst can optimise.
"""

from voltstack.operators.aggregate import merge_single_rows, pivot_fill
from voltstack.operators.dedup import dedup_latest, losers_with_winner
from voltstack.operators.filters import filter_in_recent, flag_contains_ci, flag_equals
from voltstack.operators.joins import anti_join_not_in, bounded_broadcast
from voltstack.operators.sets import labelled_counts
from voltstack.operators.windows import period_growth, rank_by, share_of_parent

__all__ = [
    "anti_join_not_in",
    "bounded_broadcast",
    "dedup_latest",
    "filter_in_recent",
    "flag_contains_ci",
    "flag_equals",
    "labelled_counts",
    "losers_with_winner",
    "merge_single_rows",
    "period_growth",
    "pivot_fill",
    "rank_by",
    "share_of_parent",
]
