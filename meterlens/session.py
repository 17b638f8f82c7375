"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A reading takes about two bytes in Parquet, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(extra_conf: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. The master, memory and `spark.checkpoint.dir` are the cluster's to set.

    The library gives the same results in any other session, whatever its time zone or ANSI mode.
    """
    return (
        SparkSession.builder.appName("meterlens")
        .config(map={**_DEFAULT_CONF, **(extra_conf or {})})
        .getOrCreate()
    )
