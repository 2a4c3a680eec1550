"""SparkSession setup with the recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimise skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up the small checkpoint that every reweighting iteration writes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Fit iterations and streaming micro-batches generate identical code, so reuse the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # A wide panel can produce a generated method that exceeds the JVM's JIT compilation limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` extend or override the recommended settings."""
    spark_conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("heritor").config(map=spark_conf).getOrCreate()


def single_machine_settings(cores: int, memory: str) -> dict[str, str]:
    """Return ``get_session`` settings for local mode, tuned for many short tasks."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
    }
