"""Embedding vectors as vectors of whole numbers, which sum and compare exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vector(vector: Column, scale: int, limit: int) -> Column:
    """``floor(scale * component)`` of every component, held to ``-limit .. limit``."""
    return F.transform(vector, lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), F.lit(limit)), F.lit(-limit)))


def finite_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has components, all of them finite numbers."""
    vector = F.col(vector_col)
    return vectors.where((F.size(vector) > 0) & F.forall(vector, lambda c: F.abs(c) < float("inf")))


def vector_length(whole: DataFrame, column: str = "x") -> int:
    """The one length of all vectors in ``column``, 0 for an empty table; vectors of several lengths are an error."""
    least, most = whole.agg(F.min(F.size(column)), F.max(F.size(column))).first()
    if least != most:
        raise ValueError(f"vectors have between {least} and {most} components; all must have the same number")
    return least or 0
