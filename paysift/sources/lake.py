"""The lake's folders and their readers and writers.

Layout under one root (any Hadoop-compatible path):
  bronze/load=/year=/month=/day=/         JSON lines (gzip), the 20 transaction fields
  fraud-alerts/<yyyy>/<MM>/<dd>/load=/   JSON lines, flagged payloads with their reason
  dead-letters/load=/              JSON lines, unprocessable or invalid messages
  outbox/load=/                    Parquet, rendered fraud alert texts
  silver/partition_year=/partition_month=/partition_bank=/   Parquet
  gold/metric=<name>/              Parquet, one folder per metric table
  quarantine/                      Parquet, Bronze rows Silver rejects
"""

import functools
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from paysift.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, LANDING_COLUMNS, SILVER_COLUMNS, SILVER_PARTITIONS


def layer_path(root: str, layer: str) -> str:
    return f"{root.rstrip('/')}/{layer}"


def gold_path(root: str, metric: str) -> str:
    return f"{layer_path(root, 'gold')}/metric={metric}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (works for any Hadoop-compatible store)."""
    return _file_system(spark, path).exists(spark._jvm.org.apache.hadoop.fs.Path(path))


def _file_system(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())


# --- Bronze -----------------------------------------------------------------

BRONZE_COMPRESSION = "gzip"  # JSON lines repeat every field name in every row


def write_load(df: DataFrame, path: str, load: str, fmt: str = "parquet", by: tuple = (),
               max_records_per_file: int = 0, compression: str | None = None) -> None:
    """Write one load's rows under `load=<load>/`, in place of all that this load wrote before.

    A retried batch or a rerun, with the same input or other, leaves exactly its own rows,
    none included.  A stop during the write leaves other loads as they are.
    """
    compression = compression or ("zstd" if fmt == "parquet" else "none")
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .option("maxRecordsPerFile", max_records_per_file).option("compression", compression)
     .partitionBy(*by).format(fmt).save(f"{path.rstrip('/')}/load={load}"))


def read_layer(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a layer with a fixed schema; a layer that was never written is empty.

    Folders that a stopped rewrite has new contents for are read from those.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).where(F.lit(False))  # known to be empty, so joins with it cost nothing
    read = lambda root: spark.read.schema(schema).option("basePath", root).format(fmt).load(root)
    rows = read(path)
    for aside in _rewrites_ready(spark, path):
        replaced = spark.read.parquet(f"{aside}/folders").withColumnRenamed("folder", "_folder")
        kept = rows.withColumn("_folder", folder_of(path)).join(F.broadcast(replaced), "_folder", "left_anti").drop("_folder")
        rows = kept.unionByName(read(f"{aside}/new"))
    return rows


def write_bronze(df: DataFrame, path: str, load: str = "landed", max_records_per_file: int = 0) -> None:
    """Land transactions as JSON lines under load=/year=/month=/day= folders.

    `df` must carry the 20 transaction fields and the year, month, day columns.  Each
    writer names its unit of input with `load` (a stream batch, a backfill run, a
    landing) and replaces only that.  A rebalance lets adaptive execution split a hot
    day into several writers and merge small ones.
    """
    write_load(df.select(*BRONZE_COLUMNS).hint("rebalance", *LANDING_COLUMNS), path, load, "json",
               tuple(LANDING_COLUMNS), max_records_per_file, BRONZE_COMPRESSION)


def scan_bronze(spark: SparkSession, path: str, load: str | None = None) -> DataFrame:
    """Read Bronze JSON with the explicit 20-field schema plus the landing folders; one load only, if named.

    No inference pass, and a layer written by only one producer still has every column.
    """
    schema = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("load", T.StringType())])
    rows = read_layer(spark, path, schema, "json")
    return (rows if load is None else rows.where(F.col("load") == load)).select(*BRONZE_COLUMNS)


# --- Silver -----------------------------------------------------------------

def write_silver(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write Silver rows as Parquet partitioned by year, month and bank."""
    (df.hint("rebalance", *SILVER_PARTITIONS)
     .write.mode(mode)
     .partitionBy(*SILVER_PARTITIONS)
     .parquet(path))


def scan_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read Silver with its fixed schema; filters on year and month prune folders.

    The bank column comes from the stored bank code, since a folder name cannot hold an
    empty code.
    """
    return (read_layer(spark, path, silver_schema(spark)).withColumn("partition_bank", F.col("sender_bank_code"))
            .select(*SILVER_COLUMNS))


@functools.cache
def silver_schema(spark: SparkSession) -> T.StructType:
    from paysift.operators.silver import bronze_to_silver
    return bronze_to_silver(spark.createDataFrame([], BRONZE_SCHEMA)).schema


# --- Gold -------------------------------------------------------------------

def write_gold(df: DataFrame, root: str, metric: str) -> None:
    """Replace one Gold table in full."""
    df.write.mode("overwrite").parquet(gold_path(root, metric))


def scan_gold(spark: SparkSession, root: str, metric: str) -> DataFrame:
    """Read one Gold table from its own folder (the tables' schemas differ)."""
    return spark.read.parquet(gold_path(root, metric))


# --- Ingest sinks ---------------------------------------------------------------

DEAD_LETTER_COLUMNS = ["message_id", "batch_id", "received_at", "transaction_type", "body", "route", "reason"]


def write_dead_letters(df: DataFrame, path: str, load: str) -> None:
    """Unprocessable and invalid deliveries as JSON lines, bodies exactly as received."""
    write_load(df.select(*DEAD_LETTER_COLUMNS), path, load, "json")


def scan_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    schema = ("message_id bigint, batch_id bigint, received_at timestamp, transaction_type string, "
              "body string, route string, reason string")
    return read_layer(spark, path, schema, "json").select(*DEAD_LETTER_COLUMNS)


OUTBOX_SCHEMA = "transaction_id string, message_id bigint, subject string, body string"
ALERT_SCHEMA = ("transaction_id string, message_id bigint, received_at timestamp, fraud_reason string, "
                "payload string")


ALERT_COLUMNS = ["transaction_id", "message_id", "arrival_date", "fraud_reason", "payload"]


def write_fraud_alerts(df: DataFrame, root: str, load: str) -> None:
    """Flagged payloads as JSON lines under `<yyyy>/<MM>/<dd>/load=<load>/` of the UTC arrival date.

    Writing a load again replaces its files on every date, and no other load's.  An alert
    without an arrival time lies under 1970/01/01.
    """
    alerts = fraud_alert_rows(df).withColumn("folder", alert_folder(F.lit(load)))
    folders = {r[0] for r in alerts.select("folder").distinct().collect()} | _alert_folders_of(df.sparkSession, root, load)
    replace_folders(alerts.drop("received_day"), root, folders)


def fraud_alert_rows(fraud: DataFrame, *keep: str) -> DataFrame:
    """What an alert stores of a flagged delivery, and the day whose folder it goes to; `keep` adds columns."""
    day = F.coalesce(F.to_date("received_at"), F.lit("1970-01-01").cast("date"))
    return fraud.select(*keep, "transaction_id", "message_id", "received_at", "fraud_reason", F.col("body").alias("payload"),
                        day.alias("received_day"))


def alert_folder(load: Column) -> Column:
    return F.concat(F.date_format("received_day", "yyyy/MM/dd"), F.lit("/load="), load)


def replace_folders(df: DataFrame, root: str, folders: set[str], fmt: str = "json", dealt: bool = False,
                    compression: str | None = None) -> None:
    """Make `folders` under `root` hold exactly the rows of `df` that name them in the column `folder`.

    One job writes all of them; a folder that no row names ends empty, and others stay as they
    are.  A partitioned write can only name folders `column=value` and clears either all of
    them or none that it leaves empty.  So the folders are given to a short-lived table as the
    places of its partitions, and Spark replaces their contents.  `folders` is a list on the
    driver: keep it to days and loads.  Rows that are `dealt` stay in their tasks, which then
    decide how many files a folder gets.
    """
    if not folders:
        return
    spark, root, own = df.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    table, unused = f"paysift_folders_{own}", f"{root}/_table-{own}"
    # an overwrite clears the partitions' places only if the table's own folder exists
    _file_system(spark, unused).mkdirs(spark._jvm.org.apache.hadoop.fs.Path(unused))
    packed = f"OPTIONS (compression '{compression}')" if compression else ""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != "folder")
    spark.sql(f"CREATE TABLE {table} ({columns}, folder string) USING {fmt} {packed} PARTITIONED BY (folder) "
              f"LOCATION '{_quoted(unused)}'")
    try:
        places = " ".join(f"PARTITION (folder='{_quoted(n)}') LOCATION '{_quoted(f'{root}/{n}')}'" for n in sorted(folders))
        spark.sql(f"ALTER TABLE {table} ADD {places}")
        rows = df.select(*[c for c in df.columns if c != "folder"], "folder")
        (rows if dealt else rows.hint("rebalance", "folder")).write.insertInto(table, overwrite=True)
    finally:
        spark.sql(f"DROP TABLE {table}")
        _file_system(spark, unused).delete(spark._jvm.org.apache.hadoop.fs.Path(unused), True)


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _alert_folders_of(spark: SparkSession, root: str, load: str) -> set[str]:
    """The folders, as `yyyy/MM/dd/load=<load>`, that already hold alerts of a load."""
    pattern = f"{root.rstrip('/')}/*/*/*/load={load}"
    found = _file_system(spark, root).globStatus(spark._jvm.org.apache.hadoop.fs.Path(pattern)) or []
    return {"/".join(f.getPath().toString().split("/")[-4:]) for f in found}


def scan_fraud_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Read every alert back; arrival_date comes from the folders it sits in."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], ALERT_SCHEMA + ", arrival_date date").select(*ALERT_COLUMNS)
    day = F.regexp_extract("_metadata.file_path", r"/(\d{4}/\d{2}/\d{2})/load=[^/]*/[^/]*$", 1)
    return (spark.read.schema(ALERT_SCHEMA).option("recursiveFileLookup", "true").json(root)
            .withColumn("arrival_date", F.to_date(day, "yyyy/MM/dd")).select(*ALERT_COLUMNS))


def scan_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Every rendered fraud alert text."""
    return read_layer(spark, root, OUTBOX_SCHEMA).select("transaction_id", "message_id", "subject", "body")


# --- Rewriting folders of a layer --------------------------------------------------------

def rewrite_folders(df: DataFrame, root: str, folders: set[str], fmt: str) -> None:
    """Replace whole folders of a layer by the rows of `df`, which may come from these folders.

    The new contents are first written aside and marked ready; from then on `read_layer` takes
    them instead of the old ones.  They are then copied into place.  So every row is there
    exactly once whenever the job stops, and `finish_rewrites` completes a stopped copy.  `df`
    names each row's folder in `folder`, as for `replace_folders`.
    """
    if not folders:
        return
    spark = df.sparkSession
    aside = f"{root.rstrip('/')}/_rewrite-{uuid.uuid4().hex}"
    replace_folders(df, f"{aside}/new", folders, fmt, dealt=True)
    spark.createDataFrame([(f,) for f in sorted(folders)], "folder string").coalesce(1).write.parquet(f"{aside}/folders")
    _file_system(spark, aside).create(spark._jvm.org.apache.hadoop.fs.Path(f"{aside}/_ready")).close()
    _publish(spark, root, aside, fmt, df.drop("folder").schema)
    _file_system(spark, aside).delete(spark._jvm.org.apache.hadoop.fs.Path(aside), True)


def finish_rewrites(spark: SparkSession, root: str, fmt: str, schema) -> None:
    """Copy into place what an earlier, stopped `rewrite_folders` had ready."""
    for aside in _rewrites_ready(spark, root):
        _publish(spark, root, aside, fmt, schema)


def _publish(spark: SparkSession, root: str, aside: str, fmt: str, schema) -> None:
    folders = {r[0] for r in spark.read.parquet(f"{aside}/folders").collect()}
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").format(fmt).load(f"{aside}/new")
    # a part of a file would become a file of its own, so whole files are dealt to the tasks
    rows = (rows.select("*", folder_of(f"{aside}/new").alias("folder"), F.col("_metadata.file_path").alias("_file"))
            .repartition("folder", "_file").drop("_file"))
    replace_folders(rows, root, folders, fmt, dealt=True)
    _file_system(spark, aside).create(spark._jvm.org.apache.hadoop.fs.Path(f"{aside}/_done")).close()


def _rewrites_ready(spark: SparkSession, root: str) -> list[str]:
    """Rewrites that are ready but not yet copied into place."""
    path, fs = spark._jvm.org.apache.hadoop.fs.Path, _file_system(spark, root)
    ready = fs.globStatus(path(f"{root.rstrip('/')}/_rewrite-*/_ready")) or []
    asides = [r.getPath().getParent().toString() for r in ready]
    return [a for a in asides if not fs.exists(path(f"{a}/_done"))]


def folder_of(root: str) -> Column:
    """The folder under `root` of the file that a row was read from."""
    inner = F.substring_index("_metadata.file_path", f"/{root.rstrip('/').split('/')[-1]}/", -1)
    return F.url_decode(F.replace(F.regexp_replace(inner, "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
