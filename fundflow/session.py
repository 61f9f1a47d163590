"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and shuffle sizes from the sizes actually produced; its
skew-join split breaks a shuffle partition that one hot key (a kiosk referrer, an emulator
device) fills into pieces joined separately. Sizes are only set where the session has none.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
}


def configure(spark: SparkSession, overwrite: bool = False) -> SparkSession:
    """Apply the recommended SQL settings that the session does not set yet."""
    for key, value in RECOMMENDED.items():
        if overwrite or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
