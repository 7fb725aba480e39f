"""A helper for column expressions with higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it in a loop."""
    return F.transform(F.array(value), lambda x: func(x))[0]
