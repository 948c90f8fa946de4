"""Top-k with a place column.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each partition
keeps its own k best rows and only those reach the final merge, so no full sort
or shuffle of the input happens.  Places are numbered afterwards over at most k
rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, place: str = "place") -> DataFrame:
    """The first k rows in ``order`` (which must be total), with places 1..k."""
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(place), "*")
