"""Spark session and configuration helpers. On a cluster, pass in the session that the cluster provides."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, memory: str = "4g") -> SparkSession:
    """Get or create a local session with one shuffle partition per core and the Spark UI disabled."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tableloupe")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Profiling runs many short jobs. These three settings reduce per-job planning and compilation overhead.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        # Whole-stage codegen slows down scans of about 50 or more columns, as the JIT compiles them late or never.
        .config("spark.sql.codegen.maxFields", 48)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings but case-sensitive column names, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key) or key.startswith("spark.tableloupe."):
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.caseSensitive", "true")
    return new_session
