"""Reusable DataFrame operators: skew-safe ranking and shared measures."""

from paddock.operators.measures import (
    dominance,
    dominance_measures,
    points_and_races,
    profile_numeric,
    standings_measures,
)
from paddock.operators.ranking import rank_desc, top_k_by_rank, within_top_k

__all__ = [
    "dominance",
    "dominance_measures",
    "points_and_races",
    "profile_numeric",
    "rank_desc",
    "standings_measures",
    "top_k_by_rank",
    "within_top_k",
]
