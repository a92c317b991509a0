"""Helpers for small DataFrames whose size is bounded by a schema or parameter rather than by data volume."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, so that reading it does not start a Python worker."""
    fields = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(fields)
    return spark.createDataFrame(
        pa.table([list(values) for values in columns], schema=to_arrow_schema(fields)),
        fields,
    )


def rank_small_df(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a bounded-size result, such as one row per column, in ascending order and add a 1-based ``position``."""
    entry = struct(struct(*order_by).alias("order"), struct(*df.columns).alias("row"))
    sorted_df = df.agg(sort_array(collect_list(entry)).alias("entries")).select(
        posexplode("entries")
    )
    return sorted_df.select(
        "col.row.*", (col("pos") + 1).cast("long").alias("position")
    )
