"""Spark sessions with the recommended configuration. The jobs also run on any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # These three reduce per-query overhead, which adds up in loops and micro-batches.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Streaming state grows over time, so on a cluster it is kept on disk rather than on the heap.
_CLUSTER_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Inputs in local mode are small, so they need smaller splits to use all cores.
_LOCAL_CONF = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(local_cores: int | None = None, **overrides: str) -> SparkSession:
    """Get or create a Spark session.

    If ``local_cores`` is set, it runs in local mode. Otherwise the master and the number of
    shuffle partitions come from ``spark-submit``.
    """
    conf = dict(RECOMMENDED_CONF)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        conf |= _LOCAL_CONF
    else:
        conf |= _CLUSTER_CONF
    return (
        SparkSession.builder.appName("pactmill")
        .config(map=conf | overrides)
        .getOrCreate()
    )


def small_files_session(spark: SparkSession) -> SparkSession:
    """Create a new session from ``spark``, tuned for a landing folder with many small files.

    By default Spark lists up to 32 folders sequentially, uses one task per new file to look it up
    and packs only 32 files into a read task. This session balances all three across the cores.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    listing_tasks = 2 * spark.sparkContext.defaultParallelism
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 8)
    session.conf.set("spark.sql.files.openCostInBytes", 64 * 1024)
    return session
