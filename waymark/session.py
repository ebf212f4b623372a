"""SparkSession creation and default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # No stream drops late data, so state grows with key cardinality and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # The cycle table alone generates more classes than the default cache size of 100, and refreshes reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "waymark", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` take precedence over ``DEFAULT_SETTINGS``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key instead of rejecting the whole document as invalid."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
