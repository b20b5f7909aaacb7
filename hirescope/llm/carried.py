"""Carry the columns that an operator does not use, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The used columns, and all others inside one column ``carried``, where no name can clash."""
    others = [docs[name] for name in docs.columns if name not in used]
    return docs.select(*used, F.struct(F.lit(True).alias("_"), *others).alias("carried"))


def unpacked(columns: list[str], *used: str) -> list[Column]:
    """The columns of a packed table in their first order."""
    return [F.col(name) if name in used else F.col("carried")[name].alias(name) for name in columns]
