"""SparkSession builders for the CLI and local runs. The jobs also work with any existing session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every column takes longer than many of the small jobs themselves.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default cache size of 100, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in a cloned session, which would otherwise get its own class loader and codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(settings: Mapping[str, object] | None = None) -> SparkSession:
    """Get or create a session using the cluster and resources passed to ``spark-submit``."""
    return (
        SparkSession.builder.appName("sirenlake")
        .config(map=_DEFAULT_SPARK_CONF | dict(settings or {}))
        .getOrCreate()
    )


def start_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": cores,
    }
    return start_session(local_conf | dict(settings or {}))
