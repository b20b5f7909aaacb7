"""Use a costly value several times in one expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once for each row.

    A column stands for its whole expression, which Spark may compute at every place that names it, in branches above all.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
