"""SparkSession setup for the CLI. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Must be set at startup. Disables the Spark UI and the slow capture of Python call sites for each expression.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for skewed inputs and long-running streams. The cluster configuration takes precedence.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "ledgerline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `settings`, applying the defaults to any keys that are not configured."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark
