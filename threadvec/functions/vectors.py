"""Dense-vector expressions over ``array<double>`` columns.

Vectors have a fixed, small dimension (25 by default), so sums and dot
products are unrolled into plain arithmetic that stays inside whole-stage
code generation instead of going through higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 25


def component_columns(prefix: str, dim: int = DIM) -> list[str]:
    return [f"{prefix}{i}" for i in range(dim)]


def assemble(prefix: str, dim: int = DIM) -> Column:
    """``array<double>`` from the columns ``prefix0 .. prefix{dim-1}``."""
    return F.array(*[F.col(c).cast("double") for c in component_columns(prefix, dim)])


def is_nonzero(vector: str | Column) -> Column:
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.exists(vector, lambda x: x != 0)


def zeros(dim: int = DIM) -> Column:
    return F.array(*[F.lit(0.0) for _ in range(dim)])


def dot(a: str, b: str, dim: int = DIM) -> Column:
    terms = [F.col(a)[i] * F.col(b)[i] for i in range(dim)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def norm(a: str, dim: int = DIM) -> Column:
    return F.sqrt(dot(a, a, dim))


def cosine(a: str, b: str, dim: int = DIM) -> Column:
    """Cosine similarity, null when either vector is zero, clipped to [-1, 1]."""
    raw = F.try_divide(dot(a, b, dim), norm(a, dim) * norm(b, dim))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
