"""Groups of any size as arrays of a bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_ROWS = 10_000


def chunked(rows: DataFrame, key: str, order: list[str], value: Column, size: int = CHUNK_ROWS) -> DataFrame:
    """(key, chunk, values): each key's values in ``order``, in arrays of at most ``size``.

    ``chunk`` grows along a key's values but may skip numbers. Rows are range-partitioned by key and
    order, which cuts a key that holds a large share of all rows into several tasks;
    no task, row or window ever sees a whole group.
    """
    by = [key, *order]
    ranged = (rows.select(*by, value.alias("_value")).repartitionByRange(*by).sortWithinPartitions(*by)
              .withColumn("_place", F.monotonically_increasing_id()))
    return (ranged.groupBy(key, F.floor(F.col("_place") / size).alias("chunk"))
            .agg(F.array_sort(F.collect_list(F.struct("_place", "_value"))).alias("_values"))
            .select(key, "chunk", F.col("_values._value").alias("values")))
