"""Session settings that these jobs are designed around."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (coalesces small
# shuffle partitions and splits skewed join partitions at run time), UTC
# session time, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Running counts can hold millions of keys; RocksDB keeps stream state
    # off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

# Bytes of input or shuffle data one task should handle.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES,
                   minimum: int = 8) -> int:
    """Shuffle partitions for an input of ``input_bytes``: about one per ``target_bytes``.

    Adaptive execution merges partitions that turn out small, so erring high
    is cheap; 100 TB of input gives about 400,000.
    """
    return max(minimum, -(-int(input_bytes) // int(target_bytes)))


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    ``master`` is left to ``spark-submit`` when None. ``shuffle_partitions``
    should be sized so one shuffle partition holds roughly 128-256 MB at the
    target data size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
