"""An optimizer barrier for expressions that are expensive or have side effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    With a plain projection, the optimizer inlines an expression into each downstream filter that
    uses it and pushes other filters below it. A single-row generator prevents both.
    """
    computed = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(computed)))
