"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Like `withColumns`, but every expression is evaluated exactly once per row.

    Predicate pushdown inlines a derived column's expression into each filter condition, which
    would parse the same string several times. Catalyst cannot push these filters through a
    generator, and a single-row generator still supports whole-stage code generation. Column
    pruning does not apply inside the generator, so pass only the columns that are needed.
    """
    if not columns:
        return rows
    struct_array = array(
        struct(*(column.alias(name) for name, column in columns.items()))
    )
    rows = rows.withColumn("_once", struct_array).drop(*columns)
    return rows.select("*", inline_outer("_once")).drop("_once")
