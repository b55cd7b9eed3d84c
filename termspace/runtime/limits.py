"""Size limits for broadcasts and for results collected to the driver."""

from pyspark.sql import SparkSession

BROADCAST_SETTING = "spark.termspace.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
SUMMARY_SETTING = "spark.termspace.summaryBytes"
DEFAULT_SUMMARY_BYTES = 256 << 20
DOUBLE_BYTES = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast table or matrix."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_summary_limit(spark: SparkSession) -> int:
    """Return the maximum bytes a single reduction may collect. The default allows an R factor of 5,792 columns."""
    return int(spark.conf.get(SUMMARY_SETTING, str(DEFAULT_SUMMARY_BYTES)))


def max_broadcast_vectors(spark: SparkSession, width: int) -> int:
    """How many vectors of ``width`` doubles fit the broadcast limit; at least one."""
    return max(1, get_broadcast_limit(spark) // (DOUBLE_BYTES * max(1, width)))
