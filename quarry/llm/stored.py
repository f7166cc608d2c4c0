"""Tables the operators read and the intermediates they write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.storage import run_folder
from quarry.sources.tables import read_table

# Spark then deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A Python worker gets so many bytes of rows at a time, or one row. It needs a multiple of
# that for its work, and keeps much of it while idle.
BATCH_LIMIT = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """``settings`` for the jobs that start inside."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def written(df: DataFrame, name: str, settings: dict[str, str] | None = None) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    Later steps start from the stored rows, so a lost executor never sends
    work back past this point, and the shuffle files behind them can go.
    ``settings`` hold for the job that writes.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with session_settings(spark, {SHUFFLE_CLEANUP: "true"} | (settings or {})):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
