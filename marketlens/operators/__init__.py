"""Reusable relational building blocks shared by the analyses."""

from marketlens.operators.numbering import dense_numbers
from marketlens.operators.relational import (
    HOT_KEY_ROWS,
    attach_counts,
    count_per_key_joined_back,
    keyed_anti_join,
    rank_within_groups,
    rank_globally,
    top_k,
)

__all__ = [
    "HOT_KEY_ROWS",
    "attach_counts",
    "count_per_key_joined_back",
    "dense_numbers",
    "keyed_anti_join",
    "rank_within_groups",
    "rank_globally",
    "top_k",
]
