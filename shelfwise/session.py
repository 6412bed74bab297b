"""Session settings the jobs rely on, and a builder for standalone runs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job expects: UTC rendering of timestamps, adaptive execution (coalescing
# small shuffle partitions and splitting skewed ones), ANSI semantics with try_* for lenience.
# The JVM never compiles methods of over 8000 bytes and interprets them many times slower.  Stages that
# would need one, such as typing all fields of a record, are generated in smaller methods instead.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs depend on to an existing session."""
    for k, v in JOB_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(master: str | None = None, app_name: str = "shelfwise",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings; the UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in JOB_SETTINGS.items():
        builder = builder.config(k, v)
    return configure(builder.getOrCreate())
