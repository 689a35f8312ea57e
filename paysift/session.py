"""Session settings every job relies on, and the shared work folder.

Jobs need a UTC session time zone (zone-less timestamp text means UTC) and a
checkpoint folder on shared storage, which also hosts the lake folders that
queries write and read back.  The cluster names that folder in
`spark.checkpoint.dir`.  A local session without one gets a fresh temporary folder;
on a cluster the jobs refuse to start, as executors could not see each other's files.
"""

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

LOOKUP_ROWS = 1_000_000  # up to so many narrow rows are sent to every task


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC, make sure a checkpoint folder is set, ship the package.

    Also lets adaptive execution size the partitions of cached plans (jobs cache a
    routed batch before fanning it out to several sinks).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    # listing a layer's many day folders needs a few tasks per core, not one per folder
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * spark.sparkContext.defaultParallelism))
    checkpoint_root(spark)
    ship_package(spark)
    return spark


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the Pandas state functions).

    Zips the installed package once per Spark application and adds it with addPyFile,
    the programmatic form of --py-files; Spark distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="paysift-pkg-"), "paysift.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(app)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder: the session's setting, else (in a local session only) a new temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(sc.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="paysift-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def is_local(master: str) -> bool:
    """Whether a Spark master runs its tasks inside the driver."""
    return master == "local" or master.startswith("local[")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` under the checkpoint root and read it back: computed once, and safe when executors are lost."""
    path = work_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame, name: str) -> DataFrame:
    """`df` written out for joins that look a few rows up in it.

    As long as it is small every task gets a copy, so that the rows it is joined to stay where
    they are; a large one is joined by a shuffle.
    """
    rows = stored(df, name)
    return F.broadcast(rows) if rows.count() <= LOOKUP_ROWS else rows


def local_session(app: str = "paysift", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for scripts and tests, with the settings the jobs expect."""
    spark = (SparkSession.builder.master(f"local[{cores}]").appName(app)
             .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
             .config("spark.sql.adaptive.enabled", "true")
             .config("spark.ui.enabled", "false")
             .config("spark.ui.showConsoleProgress", "false")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.driver.memory", os.environ.get("PAYSIFT_DRIVER_MEMORY", "8g"))
             .getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)
