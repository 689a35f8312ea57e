"""A class-based n-gram language model: words are predicted through classes of words.

The most frequent words are put into classes by exchange clustering: each word in turn moves
to the class that makes the training text likeliest, until none moves.  Every other training
word then joins the class that fits best between the classes of the words beside it, where
all words not yet clustered count as one class.  Transitions
between classes and the words' shares of their class are counted over all training tokens.

A word's chance is that of its class after the class of the word before it, times its share
of the class.  Every count is discounted; what that leaves in a class goes to unknown words,
which count as one type.

Words are lower-cased (A-Z) and separated by ASCII white space; every text ends in an end
token, so a null or empty text is that token alone.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift.llm import hashing
from paysift.llm.documents import KEY, TEXT, keyed, stored

END = np.uint64(0x5EED)
BATCH = 16 << 20
PAIR = ["before", "came", "word", "of"]


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the texts' offsets."""
    words, at = hashing.word_hashes(*hashing.text_bytes(texts))
    return np.insert(words, at[1:], END), at + np.arange(len(at))


def _find(sorted_hashes: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Index of each hash in a sorted list, -1 where it is missing."""
    if not len(sorted_hashes):
        return np.full(len(h), -1)
    i = np.minimum(np.searchsorted(sorted_hashes, h), len(sorted_hashes) - 1)
    return np.where(sorted_hashes[i] == h, i, -1)


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 20) -> np.ndarray:
    """Assign words to classes by exchange, from counts of (history word, next word).

    Maximises the likelihood of class transitions; starts from the order of frequency.
    """
    n = len(pairs)
    of = np.arange(n) % classes
    f = lambda x: x * np.log(np.maximum(x, 1e-300))
    member = np.eye(classes)[of]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for w in range(n):
            a, self_ = of[w], pairs[w, w]
            member[w, a] = 0
            row, column = pairs[w] @ member, pairs[:, w] @ member
            table[a] -= row
            table[:, a] -= column
            table[a, a] -= self_
            np.maximum(table, 0, out=table)
            gain = (f(table + row) - f(table)).sum(axis=1) + (f(table.T + column) - f(table.T)).sum(axis=1)
            d = table.diagonal()
            gain += f(d + row + column + self_) - f(d + row) - f(d + column) + f(d)
            out, into = table.sum(axis=1), table.sum(axis=0)
            gain -= f(out + row.sum() + self_) - f(out) + f(into + column.sum() + self_) - f(into)
            b = int(np.argmax(gain)) if gain.max() > gain[a] + 1e-9 else a
            moved |= b != a
            of[w], member[w, b] = b, 1
            table[b] += row
            table[:, b] += column
            table[b, b] += self_
        if not moved:
            break
    return of


def _pairs(h: np.ndarray, of: np.ndarray, end: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where a token and the one before it both have a known class, and for the other tokens
    both words and classes.  A word whose class is known repeats its neighbour's hash, so that
    no frequent word takes part in a join."""
    before, came = np.concatenate(([END], h[:-1])), np.concatenate(([end], of[:-1]))
    both = (of >= 0) & (came >= 0)
    h, of, before, came = h[~both], of[~both], before[~both], came[~both]
    return both, [np.where(came < 0, before, h).view(np.int64), came.astype(np.int32),
                  np.where(of < 0, h, before).view(np.int64), of.astype(np.int32)]


def _with_classes(pairs: DataFrame, vocabulary: DataFrame, unknown: int) -> DataFrame:
    """Look up the classes that are still open (-1) and the counts of the later words."""
    first = vocabulary.select(F.col("word").alias("before"), F.col("class").alias("before_class"))
    named = lambda known, found: F.when(F.col(known) >= 0, F.col(known)).otherwise(F.coalesce(found, F.lit(unknown)))
    return (pairs.join(vocabulary, "word", "left").join(first, "before", "left")
            .withColumn("came_from", named("came", "before_class")).withColumn("goes_to", named("of", "class")))


class ClassModel:
    """Log chances by token; `known` holds the most frequent words, `of` and `counts` their classes and counts.

    The last row and column of `moves` are those of unknown words.
    """

    def __init__(self, known, counts, of, moves, sizes, members, n, types, singles):
        self.known, self.counts, self.of, self.sizes, self.n, self.types = known, counts, of, np.maximum(sizes, 1.0), n, types
        self.discount = min(0.9, (singles + 1) / max(types, 1))
        left = np.where(members > 0, self.discount * members / self.sizes, 1.0)
        moves = (moves + 0.5) / (moves + 0.5).sum(axis=1, keepdims=True)
        moves = np.vstack((moves, members / max(members.sum(), 1) @ moves))
        self.moves = np.log10(np.maximum(np.column_stack((moves, moves @ left)), 1e-300))
        self.end = int(of[_find(known, np.array([END]))[0]])

    def base(self, count):
        return np.log10((count + 0.5) / (self.n + 0.5 * (self.types + 1)))

    def score(self, texts: pa.Array):
        """Per text: tokens, known tokens, base and model scores so far, and the pairs to look up."""
        h, at = tokens(texts)
        place = _find(self.known, h)
        seen = place >= 0
        of, count = np.where(seen, self.of[place], -1), self.counts[place].astype(float)
        both, open_ = _pairs(h, of, self.end)
        model = np.where(seen, np.log10(np.maximum(count - self.discount, 1e-9) / self.sizes[of]), 0)
        model[both] += self.moves[np.concatenate(([self.end], of[:-1]))[both], of[both]]
        total = lambda x: np.add.reduceat(x, at[:-1])
        offsets = np.concatenate(([0], np.cumsum(~both)))[at].astype(np.int32)
        return [np.diff(at), total(seen.astype(np.int64)), total(np.where(seen, self.base(count), 0)), total(model),
                pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(x) for x in open_], PAIR))]


def _assign(spark: SparkSession, texts: DataFrame, top: np.ndarray, of: np.ndarray, pairs: np.ndarray,
            sizes: np.ndarray) -> DataFrame:
    """(word, n, class) of every word outside `top`: the class likeliest between its neighbours' classes."""
    classes, end = len(sizes), int(_find(top, np.array([END]))[0])
    of, width = np.append(of, classes), classes + 1
    member = np.eye(width)[of]
    moves = member.T @ pairs @ member + 0.5
    moves = np.log(moves / moves.sum(axis=1, keepdims=True))
    fit = (moves[:, None, :-1] + moves.T[None, :, :-1] - np.log(np.maximum(sizes, 1))).reshape(-1, classes).astype(np.float32)

    def around(batches):
        for batch in hashing.record_pieces(batches, BATCH):
            h = tokens(batch.column(1))[0]
            if not len(h):
                continue
            ids = _find(top, h)
            before, after, rare = np.concatenate(([end], ids[:-1])), np.append(ids[1:], end), ids < 0
            word, number = np.unique(h[rare], return_inverse=True)
            found, n = np.unique(number * width ** 2 + of[before[rare]] * width + of[after[rare]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word[found // width ** 2].view(np.int64)),
                                              pa.array((found % width ** 2).astype(np.int32)), pa.array(n)], ["word", "place", "n"])

    def choose(batches):
        for batch in hashing.record_pieces(batches, 1 << 20):
            if batch.num_rows:
                places = batch.column(1)
                at = np.concatenate(([0], np.cumsum(places.value_lengths().to_numpy())))[:-1]
                place, n = (x.to_numpy() for x in places.flatten().flatten())
                best = np.add.reduceat(fit[place] * n[:, None], at).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.add.reduceat(n, at)), pa.array(best.astype(np.int32))],
                                                 ["word", "n", "class"])

    places = (texts.mapInArrow(around, "word long, place int, n long")
              .groupBy("word", "place").agg(F.sum("n").alias("n"))
              .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("places")))
    return stored(spark, places.mapInArrow(choose, "word long, n long, class int"), "vocabulary")


def train_class_model(spark: SparkSession, texts: DataFrame, clustered: int = 512, classes: int = 32,
                      held: int = 400_000) -> tuple[ClassModel, DataFrame]:
    """Count all texts (key, text), put every word into a class, and return the model and the
    table of all words but the `clustered` most frequent.  The `held` most frequent words travel with the model."""
    def count(batches):
        for batch in hashing.record_pieces(batches, BATCH):
            h, n = np.unique(tokens(batch.column(1))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(n)], ["word", "n"])

    counts = stored(spark, texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n, types, singles = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    cut = counts.orderBy(F.desc(F.col("word") == int(END)), F.desc("n"), "word").limit(clustered).toArrow().to_pandas()
    if not len(cut):
        cut = pd.DataFrame({"word": [int(END)], "n": [1]})
    top = cut["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(top)
    top, own = top[order], cut["n"].to_numpy(np.int64)[order]
    end, width, classes = int(_find(top, np.array([END]))[0]), len(top) + 1, min(classes, len(top))

    def follow(batches):
        total = np.zeros(width * width, np.int64)
        for batch in hashing.record_pieces(batches):
            ids = _find(top, tokens(batch.column(1))[0])
            ids = np.concatenate(([end], np.where(ids >= 0, ids, width - 1)))
            total += np.bincount(ids[:-1] * width + ids[1:], minlength=width * width)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    rows = texts.mapInArrow(follow, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    pairs = np.zeros(width * width)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["n"]
    pairs = pairs.reshape(width, width)
    of = exchange_clusters(pairs[:-1, :-1], classes)
    sizes, members = np.bincount(of, own, classes), np.bincount(of, minlength=classes)
    vocabulary = _assign(spark, texts, top, of, pairs, sizes)
    for r in vocabulary.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[r["class"]] += r["n"]
        members[r["class"]] += r["words"]
    more = vocabulary.orderBy(F.desc("n"), "word").limit(max(held - len(top), 0)).toArrow().to_pandas()
    known = np.concatenate((top, more["word"].to_numpy(np.int64).view(np.uint64)))
    order = np.argsort(known)
    known, number = known[order], np.concatenate((own, more["n"].to_numpy(np.int64)))[order]
    of = np.concatenate((of, more["class"].to_numpy(np.int64)))[order]
    moves = _transitions(spark, texts, vocabulary, known, of, classes)
    return ClassModel(known, number, of, moves, sizes, members, n, types, singles), vocabulary


def _transitions(spark: SparkSession, texts: DataFrame, vocabulary: DataFrame, known: np.ndarray, of: np.ndarray,
                 classes: int) -> np.ndarray:
    """How often each class follows each other one, over all tokens."""
    carried, end = spark.sparkContext.broadcast((known, of)), int(of[_find(known, np.array([END]))[0]])

    def run(batches):
        known, of = carried.value
        total = np.zeros(classes * classes, np.int64)
        batch_of = lambda columns, n: pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, n)], [*PAIR, "n"])
        for batch in hashing.record_pieces(batches):
            h = tokens(batch.column(1))[0]
            place = _find(known, h)
            ids = np.where(place >= 0, of[place], -1)
            both, open_ = _pairs(h, ids, end)
            total += np.bincount(np.concatenate(([end], ids[:-1]))[both] * classes + ids[both], minlength=classes * classes)
            yield batch_of(open_, np.ones(len(open_[0]), np.int64))
        found = np.flatnonzero(total)
        none = np.zeros(len(found), np.int64)
        yield batch_of([none, (found // classes).astype(np.int32), none, (found % classes).astype(np.int32)], total[found])

    pairs = stored(spark, texts.mapInArrow(run, "before long, came int, word long, of int, n long"), "class-pairs")
    settled = (F.col("came") >= 0) & (F.col("of") >= 0)
    looked_up = _with_classes(pairs.where(~settled).withColumnRenamed("n", "times"), vocabulary, -1)
    rows = (pairs.where(settled).select("came", "of", "n").union(looked_up.select("came_from", "goes_to", "times"))
            .groupBy("came", "of").agg(F.sum("n").alias("n")).collect())
    moves = np.zeros((classes, classes))
    for r in rows:
        moves[r["came"], r["of"]] = r["n"]
    return moves


def score_texts(spark: SparkSession, docs: DataFrame, training: DataFrame, **options) -> DataFrame:
    """One row per document of `docs` (its key, tokens, known tokens, base and model score).

    Words beyond those the model carries are looked up in the table of all words by a join.
    """
    model, vocabulary = train_class_model(spark, keyed(training), **options)
    carried = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in hashing.record_pieces(batches):
            if batch.num_rows:
                found = [x if isinstance(x, pa.Array) else pa.array(x) for x in carried.value.score(batch.column(2))]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *found], names)

    names = ["row", "doc_id", "n_tokens", "known", "base", "model", "pairs"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias(TEXT))
    scored = stored(spark, rows.mapInArrow(run, "row long, doc_id long, n_tokens long, known long, base double, model double, "
                                                "pairs array<struct<before:long,came:int,word:long,of:int>>"), "scores")
    unknown, open_ = len(model.sizes), F.col("of") < 0
    n = F.coalesce("n", F.lit(0))
    base = F.when(open_, F.log10((n + 0.5) / (model.n + 0.5 * (model.types + 1))))
    size = F.get(F.lit(model.sizes), F.col("goes_to"))
    share = F.when(open_ & (n > 0), F.log10((n - model.discount) / size)).otherwise(0.0)
    move = F.get(F.lit(model.moves.ravel()), F.col("came_from") * (unknown + 1) + F.col("goes_to"))
    looked_up = (_with_classes(scored.select("row", F.inline("pairs")), vocabulary, unknown).groupBy("row")
                 .agg(F.count_if(open_ & (n > 0)).alias("more"), F.sum(base).alias("more_base"), F.sum(move + share).alias("more_model")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return (scored.drop("pairs").join(looked_up, "row", "left")
            .select("doc_id", "n_tokens", plus("known", "more").alias("n_known"), F.lit(int(model.n)).cast("long").alias("train_tokens"),
                    plus("base", "more_base").alias("base_score"), plus("model", "more_model").alias("score")))
