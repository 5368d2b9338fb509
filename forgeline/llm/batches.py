"""How much text Python workers get at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: The default of 10,000 rows a batch can mean gigabytes where texts are long.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> SparkSession:
    """Limit batches by size; a longer text comes alone.  Returns the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark
