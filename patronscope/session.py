"""SparkSession defaults for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One feature build generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}

CLUSTER_DEFAULTS = {
    # Keep per-account streaming state on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_DEFAULTS = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    # Share one class loader between planning and tasks so generated code is compiled once.
    "spark.sql.artifact.isolation.enabled": "false",
    # Split even small files across cores.
    "spark.sql.files.openCostInBytes": "256k",
    # Model fitting runs hundreds of short Python tasks, and Unix sockets open faster than TCP.
    "spark.python.unix.domain.socket.enabled": "true",
}


def get_spark_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the ``spark-submit`` session, or a local session if ``local_cores`` is set."""
    conf = dict(_COMMON_DEFAULTS)
    if local_cores:
        conf |= _LOCAL_DEFAULTS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    elif SparkSession.getActiveSession() is None:
        conf |= CLUSTER_DEFAULTS
    conf |= settings or {}
    return SparkSession.builder.appName("patronscope").config(map=conf).getOrCreate()
