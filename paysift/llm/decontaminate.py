"""Finding benchmark passages inside documents, with DataFrame functions only.

A window of a document can only resemble a benchmark item if they share a run of words.
Each shared run places a window as long as the item over the document.  Windows and items
get a 64-bit SimHash of their word shingles; fingerprints are cut into one block more than
the radius has bits, so two fingerprints within the radius agree in at least one block and
meet in an equality join.  The pairs that are left are compared by the exact similarity of
their shingles, each weighted by how often it occurs.

Null and empty texts match nothing, and so do items of fewer words than a shingle.  Repeated
rows count once.
"""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysift.llm.documents import KEY, TEXT, keyed, stored

BITS = 64


def words_of(text: Column) -> Column:
    """Lower-case words between ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def word_shingles(words: Column, size: int) -> Column:
    """Hashes of every run of `size` words, in order; none for a shorter text."""
    return F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.xxhash64(F.slice(words, i, F.lit(size))))
    ).otherwise(F.array().cast("array<bigint>"))


def simhash(shingles: str) -> Column:
    """A 64-bit fingerprint: each bit is the majority of that bit over the shingles."""
    return F.expr(f"""aggregate(sequence(0, {BITS - 1}), 0L, (bits, b) -> bits | if(
        2 * aggregate({shingles}, 0, (n, h) -> n + cast(shiftright(h, b) & 1L as int)) > size({shingles}),
        shiftleft(1L, b), 0L))""")


def hamming_blocks(fingerprint: str, radius: int) -> Column:
    """(block number, bits) of radius + 1 blocks that together hold the whole fingerprint."""
    cuts = [i * BITS // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.expr(
        f"shiftrightunsigned({fingerprint}, {a}) & {(1 << (b - a)) - 1}L").alias("bits"))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def weighted_similarity(a: str, b: str) -> Column:
    """Sum of smaller counts over sum of larger counts, over all shingles of both."""
    count = lambda side: f"size(filter({side}, x -> x = h))"
    common = F.expr(f"aggregate(array_intersect({a}, {b}), 0, (n, h) -> n + least({count(a)}, {count(b)}))")
    return common / (F.size(a) + F.size(b) - common)


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8,
                       size: int = 5, radius: int = 15) -> DataFrame:
    """(key, item_id, similarity, first_word, n_words): each item's best window per document."""
    items = stored(spark, benchmark.select("item_id", words_of(F.col("text")).alias("w")).select(
        "item_id", F.size("w").alias("n_words"), word_shingles(F.col("w"), size).alias("item_shingles")), "items")
    items = items.where(F.size("item_shingles") > 0).withColumn("item_print", simhash("item_shingles"))
    places = items.select("n_words", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    texts = keyed(docs).select(KEY, words_of(F.col(TEXT)).alias("w"))
    runs = texts.select(KEY, F.posexplode(word_shingles(F.col("w"), size)).alias("at", "shingle"))
    windows = stored(spark, runs.join(places, "shingle").select(
        KEY, F.greatest(F.lit(0), F.col("at") - F.col("offset")).alias("first_word"), "n_words").distinct(), "windows")
    cuts = windows.groupBy(KEY).agg(F.collect_list(F.struct("first_word", "n_words")).alias("cuts"))
    cut = (keyed(docs).join(cuts, KEY).select(KEY, words_of(F.col(TEXT)).alias("w"), "cuts")
           .select(KEY, F.explode(F.transform("cuts", lambda c: F.struct(
               c["first_word"].alias("first_word"), c["n_words"].alias("n_words"),
               F.slice("w", c["first_word"] + 1, c["n_words"]).alias("w")))).alias("cut"))
           .select(KEY, "cut.*"))
    cut = stored(spark, cut, "windows").select(KEY, "first_word", "n_words", word_shingles(F.col("w"), size).alias("shingles"))
    cut = stored(spark, cut, "window-shingles").where(F.size("shingles") > 0).withColumn("print", simhash("shingles"))
    near = (cut.select("*", F.inline(hamming_blocks("print", radius)))
            .join(items.select("*", F.inline(hamming_blocks("item_print", radius))), ["n_words", "block", "bits"])
            .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius)
            .select(KEY, "item_id", "first_word", "n_words", weighted_similarity("shingles", "item_shingles").alias("similarity")))
    return (near.where(F.col("similarity") >= threshold).groupBy(KEY, "item_id")
            .agg(F.max(F.struct("similarity", -F.col("first_word"), "n_words")).alias("best"))
            .select(KEY, "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"), "best.n_words"))
