"""Spark session factories for the CLI and tests. The library itself works with any session."""

from pyspark.sql import SparkSession

# Building the feature table generates more classes than Spark's codegen cache holds by default, and each
# evicted class has to be recompiled and warmed up again.
SPARK_CONF = {"spark.sql.codegen.cache.maxEntries": 2000}


def create_cluster_session(app_name: str = "quotemill") -> SparkSession:
    """Create a session that takes its master, memory and parallelism from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def create_local_session(
    cores: int = 8, memory: str = "16g", app_name: str = "quotemill"
) -> SparkSession:
    """Create a local-mode session with one shuffle partition per core.

    The memory page size is reduced because, by default, each sort and aggregate in a task starts by zeroing 64 MB.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_CONF)
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.buffer.pageSize", "4m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
