"""Relational building blocks shared by the jobs."""

from .aggregates import count_distinct_null_as_value, rank_within, top_k
from .joins import bounded_broadcast, broadcast_if_small, never_broadcast
from .patterns import frequent_sets, frequent_values, value_bits
from .profile import null_profile, table_profile
from .rows import pick_row, split_repeated, tasks_for

__all__ = [
    "bounded_broadcast",
    "broadcast_if_small",
    "count_distinct_null_as_value",
    "frequent_sets",
    "frequent_values",
    "never_broadcast",
    "null_profile",
    "pick_row",
    "rank_within",
    "split_repeated",
    "table_profile",
    "tasks_for",
    "top_k",
    "value_bits",
]
