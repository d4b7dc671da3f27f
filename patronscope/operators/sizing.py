"""Table size estimates for choosing between broadcast and shuffle joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, NumericType, StructType

from patronscope.functions.expressions import quote

BROADCAST_LIMIT_SETTING = "spark.patronscope.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 << 20
_BYTES_PER_FIELD = 12


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, that this library will broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate. It runs no job, but reflects compressed file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the table is small enough for Spark to broadcast without a hint."""
    spark = df.sparkSession
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return estimate_size_bytes(df) < min(threshold, get_broadcast_limit(spark))


def row_bytes_sql(schema: StructType) -> str:
    """Return a SQL expression estimating a row's size in bytes in a hash table."""
    sizes = [f"{_BYTES_PER_FIELD * len(schema)}L"]
    for field in schema:
        if not isinstance(field.dataType, (NumericType, BooleanType)):
            sizes.append(
                f"coalesce(octet_length(CAST({quote(field.name)} AS STRING)), 0)"
            )
    return " + ".join(sizes)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the table's measured size is below :func:`get_broadcast_limit`.

    This scans the table, unless it is a plain file read whose files already reach the limit.
    """
    is_file_scan = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    if is_file_scan and estimate_size_bytes(df) >= get_broadcast_limit(df.sparkSession):
        return False
    (size_bytes,) = df.selectExpr(f"sum({row_bytes_sql(df.schema)})").first()
    return (size_bytes or 0) < get_broadcast_limit(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size fits and Spark would not auto-broadcast it."""
    return (
        df.hint("broadcast") if not is_auto_broadcast(df) and fits_broadcast(df) else df
    )
