"""Document fingerprints: the k smallest hashes of a text's word shingles.

Sketches are plain arrays built from DataFrame functions.  Two of them estimate how much
two texts resemble or contain each other, one of them how many distinct shingles its text
has, and sketches of parts merge into the sketch of the whole.

A null or empty text has an empty sketch; two empty sketches resemble each other fully.
A text shorter than a shingle is one shingle, so equal texts always have equal sketches.
"""

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

SIZE = 128


def with_sketches(df: DataFrame, columns: dict[str, str], words: int = 5, k: int = SIZE) -> DataFrame:
    """Add a sketch column for each text column in {text column: sketch column}."""
    split = df.select("*", *[F.filter(F.split(F.lower(F.coalesce(F.col(t), F.lit(""))), r"[\x20\x09-\x0D]+"),
                                      lambda w: w != "").alias(f"_words_{s}") for t, s in columns.items()])
    hashed = split.select(*df.columns, *[_shingles(F.col(f"_words_{s}"), words).alias(f"_all_{s}") for s in columns.values()])
    return hashed.select(*df.columns, *[F.slice(F.sort_array(F.array_distinct(f"_all_{s}")), 1, k).alias(s)
                                        for s in columns.values()])


def _shingles(w: Column, size: int) -> Column:
    return (F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
            .otherwise(F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - size + 1)),
                                   lambda i: F.xxhash64(F.slice(w, i, F.lit(size))))))


def resemblance(a: str, b: str, k: int = SIZE) -> Column:
    """Estimated Jaccard similarity: the share of the union's k smallest hashes in both."""
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(union))


def distinct_shingles(a: str, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: str, b: str, k: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has; an empty text is contained in any."""
    j = resemblance(a, b, k)
    both = j / (1 + j) * (distinct_shingles(a, k) + distinct_shingles(b, k))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def merge_sketches(parts: DataFrame, by: str, sketch: str, k: int = SIZE) -> DataFrame:
    """One sketch per value of `by`; each task keeps only its k smallest hashes per value."""
    smallest = Window.partitionBy(by).orderBy("_hash")
    return (parts.select(by, F.explode_outer(sketch).alias("_hash")).distinct()
            .withColumn("_rank", F.row_number().over(smallest)).where(F.col("_rank") <= k + 1)
            .groupBy(by).agg(F.slice(F.sort_array(F.collect_list("_hash")), 1, k).alias(sketch)))


def as_text(sketch: str) -> Column:
    """The sketch as base64 text of its 8-byte hashes."""
    digits = F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0"))
    return F.base64(F.unhex(F.array_join(digits, "")))
