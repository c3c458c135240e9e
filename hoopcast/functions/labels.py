"""Outcome labels: who won, who was predicted to win, and whether that was right."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

THRESHOLD = 0.5
"""A forecast of at least this predicts a home win."""


def home_win(hscore: Column, ascore: Column) -> Column:
    """1 if the home team scored more, else 0 (a tie or a null total gives 0)."""
    return F.when(hscore > ascore, 1).otherwise(0)


def predicted_winner(win_pred: Column, threshold: float = THRESHOLD) -> Column:
    """1 if ``win_pred >= threshold``, else 0 (a null forecast gives 0)."""
    return F.when(win_pred >= threshold, 1).otherwise(0)


def correct(predicted: Column, actual: Column) -> Column:
    """1 when the predicted winner equals the result, else 0."""
    return F.when(predicted == actual, 1).otherwise(0)
