"""Streaming sources: sockets, Parquet tables, CSV and text files.

Schemas are always given, never inferred, so a stream's columns do not
depend on which file happens to arrive first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fixed schema of the people files: a name and an age, no header.
PEOPLE_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Unbounded stream of lines typed into a TCP socket, one ``value`` column.

    Declaring the stream opens no connection; it connects when a query
    starts. The socket source keeps no offsets, so it suits demos and
    manual testing rather than jobs that must survive a restart.
    """
    return (spark.readStream.format("socket")
            .option("host", host).option("port", int(port)).load())


def read_parquet_stream(spark: SparkSession, directory: str, schema: T.StructType | str,
                        file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``directory`` (optionally only those matching ``file_glob``).

    Each file is read once; progress is kept in the query's checkpoint, so
    a restarted query continues with files it has not seen.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(directory)


def read_table_stream(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``<root>/<name>.parquet``, one file or a folder of part files.

    The last letter is written as a pattern, because a stream takes a plain path
    for a folder and would find nothing in a single file.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    stream = read_parquet_stream(spark, f"{path[:-1]}[t]", schema, None, max_files_per_trigger)
    return stream.select(*columns) if columns else stream


def read_text_stream(spark: SparkSession, directory: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream text files of ``directory``, one row per line in column ``value``."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(directory)


def read_csv_stream(spark: SparkSession, directory: str,
                    schema: T.StructType | str = PEOPLE_SCHEMA, sep: str = ",",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream headerless CSV files of ``directory`` with a fixed schema.

    No line is treated as a header. Malformed records stay as rows: a field
    that does not parse as its type is null while the others are kept;
    missing fields are null and extra fields are ignored. Double quotes
    enclose a field that holds the separator. Empty lines give no row.
    """
    reader = (spark.readStream.schema(schema)
              .option("header", "false")
              .option("sep", sep)
              .option("quote", '"')
              .option("mode", "PERMISSIVE")
              .option("enforceSchema", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.csv(directory)
