"""Linear algebra column expressions for 3x3 covariance matrices, stored one per row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import array, covar_pop

AXES = range(3)


def covariance_matrix(variables: Sequence[Column], ridge: float = 0.0) -> Column:
    """Aggregate three columns into a population covariance matrix, plus `ridge` on the diagonal."""

    def entry(i: int, j: int) -> Column:
        covariance = covar_pop(variables[min(i, j)], variables[max(i, j)])
        return covariance + ridge if i == j else covariance

    return array(*(array(*(entry(i, j) for j in AXES)) for i in AXES))


def _cofactor(matrix: Column, i: int, j: int) -> Column:
    row = matrix[(i + 1) % 3]
    next_row = matrix[(i + 2) % 3]
    return (
        row[(j + 1) % 3] * next_row[(j + 2) % 3]
        - row[(j + 2) % 3] * next_row[(j + 1) % 3]
    )


def dot(left: Column | Sequence[Column], right: Column | Sequence[Column]) -> Column:
    return reduce(add, (left[i] * right[i] for i in AXES))


def determinant(matrix: Column) -> Column:
    return dot(matrix[0], [_cofactor(matrix, 0, j) for j in AXES])


def adjugate(matrix: Column) -> Column:
    """Return the adjugate (inverse times determinant), defined even for singular matrices."""
    return array(*(array(*(_cofactor(matrix, j, i) for j in AXES)) for i in AXES))


def matvec(matrix: Column, vector: Column | Sequence[Column]) -> list[Column]:
    """Multiply a matrix by a vector."""
    return [dot(matrix[i], vector) for i in AXES]


def quadratic_form(matrix: Column, vector: Column | Sequence[Column]) -> Column:
    return dot(vector, matvec(matrix, vector))
