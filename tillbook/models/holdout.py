"""Train/test splitting for evaluating models on held-out data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def split_by_id(row_id: Column, modulus: int = 5) -> Column:
    """Deterministically assign ids divisible by ``modulus`` to ``test``, the rest to ``train``."""
    return F.when(row_id % modulus == 0, TEST).otherwise(TRAIN)
