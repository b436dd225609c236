"""Deterministic holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Return true for ids ending in 0 to 6 (7 in 36 ids). These rows are never used for training."""
    return F.right("id", F.lit(1)).between("0", "6")
