"""Vector arithmetic on numeric array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(vector: Column | str) -> Column:
    """Return the sum of the elements as a double."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two equal-length arrays."""
    return total(F.zip_with(left, right, lambda x, y: x * y))
