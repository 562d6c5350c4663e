"""Small helpers for naming and building columns."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    After a plain `withColumn`, Spark inlines the expression into every later filter on the column
    and evaluates each copy. Filters are not pushed down through a generator, so `explode` prevents that.
    """
    return df.withColumn(name, explode(array(expr)))


def count_rows() -> Column:
    return count(lit(1))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding up. Requires `dividend >= 0` and `divisor >= 1`."""
    return trunc_div(dividend - 1 + divisor, divisor)


def trunc_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate towards zero, without floating-point rounding errors."""
    return call_function("div", dividend, lit(divisor))


def fill_null_counts(df: DataFrame, *names: str) -> DataFrame:
    """Replace nulls with 0 in the given count columns, typically after an outer join."""
    return df.withColumns({name: coalesce(col(name), lit(0)) for name in names})


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a launch report, through Arrow so it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
