"""Aggregate expressions with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def all_not_null(flag: Column) -> Column:
    """Return whether all flags are non-null. True for empty input."""
    return F.count_if(flag.isNull()) == 0


def any_or_null(flag: Column) -> Column:
    """Return a three-valued OR: true if any flag is true, else null if any is null, else false."""
    return F.when(F.bool_or(flag), True).when(all_not_null(flag), False)
