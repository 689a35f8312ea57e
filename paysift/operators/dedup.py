"""One row per transaction among usable Bronze rows.

The kept copy is the least by (timestamp text, year, month, day, amount, status), with
the remaining columns as a final tie-break so the choice is deterministic.  It is taken
with a single grouped `min` over a struct: Spark aggregates partially on the map side,
so a transaction landed many times never funnels its copies into one task unsorted,
and no window sort over all of Bronze is needed.
"""

from pyspark.sql import DataFrame, functions as F

from paysift.schemas import BRONZE_COLUMNS
from paysift.session import lookup

PREFERENCE = ["timestamp", "year", "month", "day", "amount", "status"]


def keep_first_copy(df: DataFrame, key: str = "transaction_id", order=PREFERENCE,
                    count_as: str | None = None) -> DataFrame:
    """One row per `key`: the least copy by `order`, then by every other column.

    When `count_as` is given, the number of copies is added under that name.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    ordered = list(order) + rest
    aggs = [F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"_first.{c}").alias(c) for c in ordered]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*([c for c in df.columns] + ([count_as] if count_as else [])))


def split_repeated(df: DataFrame, *key: str) -> tuple[DataFrame, DataFrame]:
    """The rows of `df` whose `key` comes once, and those whose key may come again.

    Only hashes of the keys are shuffled, so whole rows need not be where most keys come once.
    `df` is read three times.
    """
    hashed = df.withColumn("_key", F.xxhash64(*key))
    again = lookup(hashed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key"), "repeated-keys")
    return hashed.join(again, "_key", "left_anti").drop("_key"), hashed.join(again, "_key", "left_semi").drop("_key")


def keep_first_copy_in_place(df: DataFrame) -> DataFrame:
    """The same rows as `keep_first_copy`, for jobs that write: only transactions with several copies are shuffled."""
    once, again = split_repeated(df, "transaction_id")
    return once.unionByName(keep_first_copy(again))


def dedup_transactions(usable: DataFrame) -> DataFrame:
    """One row per transaction_id of already-filtered Bronze rows, with the copy count."""
    kept = keep_first_copy(usable.select(*BRONZE_COLUMNS), count_as="copies")
    return kept.select("transaction_id", "copies", "timestamp", "amount", "status",
                       "year", "month", "day")


def duplicate_transactions_report(bronze: DataFrame) -> DataFrame:
    """Transaction ids landed more than once: copies, distinct versions, landing days, amount conflicts.

    Two aggregations instead of distinct counts (which would expand every row once per
    distinct aggregate): first one row per distinct version of a transaction, with how
    many copies it has, then one row per transaction.  Exact repeats collapse in the
    first step's map-side partial aggregation.
    """
    a = F.col("amount")
    usable_amount = F.when(a.isNotNull() & ~F.isnan(a), a)
    # A version is a distinct row over all 23 columns; grouping treats nulls as equal.
    versions = (bronze.filter(F.col("transaction_id").isNotNull())
                .groupBy(*BRONZE_COLUMNS)
                .agg(F.count(F.lit(1)).alias("_copies"))
                .select("transaction_id", "_copies", "year", "month", "day",
                        usable_amount.alias("_amount")))
    return (versions.groupBy("transaction_id")
            .agg(F.sum("_copies").alias("copies"),
                 F.count(F.lit(1)).alias("versions"),
                 # landing days per transaction are bounded by the days Bronze spans
                 F.size(F.collect_set(F.struct("year", "month", "day"))).cast("long").alias("landing_days"),
                 F.min("_amount").alias("_lo"), F.max("_amount").alias("_hi"))
            .filter(F.col("copies") > 1)
            .select("transaction_id", "copies", "versions", "landing_days",
                    F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False)).alias("amounts_differ")))


def conflicting_copies_report(usable: DataFrame) -> DataFrame:
    """Transactions whose usable Bronze copies disagree with the copy Silver keeps.

    For reconciliation: per transaction_id with at least one other usable copy whose
    amount or status differs from the kept one, the kept amount and status, how many
    usable copies there are, and how many differ in amount and in status (null-safe).
    The kept copies come from the same grouped min as Silver and are joined back on
    transaction_id, a join adaptive execution can split for a hot transaction.
    """
    rows = usable.select(*BRONZE_COLUMNS)
    kept = keep_first_copy(rows).select("transaction_id", F.col("amount").alias("kept_amount"),
                                        F.col("status").alias("kept_status"))
    joined = rows.select("transaction_id", "amount", "status").join(kept, "transaction_id")
    amount_differs = ~F.col("amount").eqNullSafe(F.col("kept_amount"))
    status_differs = ~F.col("status").eqNullSafe(F.col("kept_status"))
    return (joined.groupBy("transaction_id", "kept_amount", "kept_status")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count(F.when(amount_differs, F.lit(1))).alias("amount_conflicts"),
                 F.count(F.when(status_differs, F.lit(1))).alias("status_conflicts"))
            .filter((F.col("amount_conflicts") > 0) | (F.col("status_conflicts") > 0)))
