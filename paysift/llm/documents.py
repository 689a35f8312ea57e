"""Shared steps of the document operators: row keys, label folds, and tables written for reuse."""

import pickle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from paysift.session import work_folder

KEY, TEXT = "_key", "_text"


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The document's id, or a hash of its text where it has none; repeated rows share a key."""
    return F.coalesce(F.col(id_col).cast("long"), F.xxhash64(F.lit("no id"), F.col(text_col)))


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Key and text only, under names that no input column has; a null text counts as empty."""
    return docs.select(row_key(id_col, text_col).alias(KEY),
                       F.coalesce(F.col(text_col), F.lit("")).alias(TEXT))


def packed(docs: DataFrame) -> DataFrame:
    """The key beside the whole row as one struct, so that no column of the input can clash."""
    return docs.select(row_key().alias(KEY), F.struct("*").alias("_row"))


def packed_texts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """As `packed`, but different texts under one id get a key each; repeated rows still share theirs."""
    text = F.xxhash64("text")
    shared = stored(spark, docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("_shared"))
                    .agg(F.min(text).alias("_low"), F.max(text).alias("_high")).where("_low < _high").select("_shared"), "shared-ids")
    if shared.isEmpty():
        return packed(docs)
    own = F.when(F.col("_shared").isNull(), F.col(KEY)).otherwise(F.xxhash64(KEY, "_row.text"))
    return packed(docs).join(shared, F.col(KEY) == F.col("_shared"), "left").select(own.alias(KEY), "_row")


def fold(id_col: str, folds: int) -> Column:
    """A steady fold number of a document, from the CRC of its id written as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(-1)).cast("int")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows: int, even: bool = False) -> DataFrame:
    """At most `rows` labelled documents outside the held-out fold, picked by a hash of the id.

    With `even`, every label gets its turn before any gets another, up to 1,000 documents a
    label, so rare labels are in the sample too.  Only ids and labels are ranked; the texts
    of the picked rows are found with a broadcast of at most `rows` ids.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .where(fold("doc_id", folds) != held_out)
              .groupBy("doc_id").agg(F.max(F.col(label)).alias("_label")))
    if even:
        # first within 64 parts of each label, so that no task ranks more than 64,000 rows of a common one
        part = F.pmod(F.hash("doc_id"), F.lit(64))
        for by in (["_label", part], ["_label"]):
            turn = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
            picked = picked.withColumn("_turn", turn).where("_turn <= 1000")
        order = [F.col("_turn"), *order]
    picked = picked.orderBy(*order).limit(rows).select("doc_id", "_label")
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias(TEXT))
            .join(F.broadcast(picked), "doc_id").select("doc_id", TEXT, "_label"))


def fit_in_task(sample: DataFrame, fit):
    """Train on a bounded sample in one task and return the model; the driver sees neither texts nor arrays.

    `fit(table)` gets the whole sample ordered by doc_id, as an Arrow table, and returns the model.
    """
    def run(batches):
        rows = pa.Table.from_batches(list(batches), fields)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows.sort_by("doc_id")))], pa.binary())], ["model"])

    fields = to_arrow_schema(sample.schema)
    found = sample.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(found[0]) if found else fit(fields.empty_table())


def maybe_among(rows: DataFrame, keys: DataFrame, key: str = KEY) -> DataFrame:
    """Drop most rows whose key is not in `keys` before they are shuffled; rows whose key is stay all.

    The keys are marked in a bitmap of at most 16 MB, whatever their number, so it can always be
    broadcast.  The more keys there are, the more other rows pass too.
    """
    place = lambda c: F.pmod(F.xxhash64(c), F.lit(1 << 27))
    page, bit = F.shiftright(place(key), 15), place(key).bitwiseAND(32767)
    pages = (keys.select(place(keys.columns[0]).alias("_p")).groupBy(F.shiftright("_p", 15).alias("_page"))
             .agg(F.bitmap_construct_agg(F.col("_p").bitwiseAND(32767)).alias("_bits")))
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(pages), (page == F.col("_page")) & marked).select(*rows.columns)


def score_texts(rows: DataFrame, scorer, outputs: dict[str, pa.DataType]) -> DataFrame:
    """Add columns computed from the last column, a text, by `scorer(texts) -> list of arrays`."""
    from paysift.llm.hashing import record_pieces

    def run(batches):
        for batch in record_pieces(batches):
            if batch.num_rows:
                found = [pa.array(x, t) for x, t in zip(scorer(batch.column(batch.num_columns - 1)), outputs.values())]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *found], [*names, *outputs])

    names = rows.columns[:-1]
    added = [T.StructField(n, from_arrow_type(t)) for n, t in outputs.items()]
    return rows.mapInArrow(run, T.StructType(rows.schema.fields[:-1] + added))
