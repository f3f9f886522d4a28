"""Placing a value among ascending steps, such as run dates or the starts of windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def steps_reached(value: Column, steps: list[Column]) -> Column:
    """How many of the ascending steps are at or below value, found by nested comparisons.

    A row is compared with log2(steps) of them, in generated code and without a join. The
    caller decides what a null value means; here it passes every step.
    """
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(value < steps[middle], search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(steps))
