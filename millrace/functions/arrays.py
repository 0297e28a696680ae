"""Array helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_size, coalesce, lit, transform


def array_length(items: Column | str) -> Column:
    """Return the number of elements, treating a null array as empty."""
    return coalesce(array_size(items), lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row for reuse in ``body``, even inside lambdas."""
    return transform(array(value), body)[0]
