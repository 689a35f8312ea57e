"""Removing long passages that occur more than once in a collection, byte for byte.

A byte is removed if it lies in a string of `width` bytes that also starts anywhere else.
Every such string has an anchor: its short substring with the smallest hash.  Equal strings
have equal anchors, so a string whose anchor occurs once in the collection cannot repeat,
and that settles most text with a count of anchors.  Runs of neighbouring strings with one
anchor travel as one row.  Runs that are equal as a whole repeat as a whole; the others
that share an anchor go to a shard together, where a suffix array built by induced sorting
and its common prefixes show which of their strings repeat.  An anchor with more text than a
shard holds, such as that of a passage many documents share, has its strings counted one by
one by their hashes instead, which spreads over any number of tasks.

Null and short texts lose nothing.  Repeated rows are copies of each other like any texts.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift.llm import hashing
from paysift.llm.documents import KEY, TEXT, keyed, row_key, stored
from paysift.llm.suffix_array import common_prefixes, suffix_array

PLACE_BITS = np.uint64((1 << 21) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    full = np.full(-(-len(values) // width) * width, np.uint64(2 ** 64 - 1))
    full[:len(values)] = values
    blocks = full.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    m = len(values) - width + 1
    return np.minimum(after[:m], before[width - 1:width - 1 + m])


def _anchored_runs(width: int, gram: int):
    """Rows (key, anchor hash, run hash, start, length) of neighbouring strings with one anchor."""
    def run(batches):
        for batch in hashing.record_pieces(batches):
            data, bounds = hashing.text_bytes(batch.column(1))
            for at in range(0, len(data) - width + 1, hashing.PIECE):
                stop = min(at + hashing.PIECE, len(data) - width + 1)
                c = data[at:stop + width - 1]
                power, inverse = hashing.powers(len(c) + 1)
                total = np.zeros(len(c) + 1, np.uint64)
                np.cumsum((c.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
                grams = hashing.mix((total[gram:] - total[:-gram]) * inverse[:len(c) - gram + 1])
                placed = (grams & ~PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
                anchor = (_smallest(placed, width - gram + 1) & PLACE_BITS).astype(np.int64)
                edge = bounds[(bounds > at) & (bounds < stop + width - 1)] - at
                crossing = np.zeros(len(c) + 1, np.int64)
                np.add.at(crossing, np.maximum(edge - width + 1, 0), 1)
                np.add.at(crossing, edge, -1)
                anchor[np.cumsum(crossing)[:len(anchor)] > 0] = -1
                changes = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
                first = np.concatenate(([0], changes))
                last = np.concatenate((changes, [len(anchor)]))
                inside = anchor[first] >= 0
                first, last = first[inside], last[inside]
                place = anchor[first]
                content = hashing.mix((total[last + width - 1] - total[first]) * inverse[first])
                shape = ((place - first) * 65536 + (last - first)).astype(np.uint64)
                doc = np.searchsorted(bounds, first + at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), pa.array(grams[place].view(np.int64)),
                     pa.array(hashing.mix(content + shape).view(np.int64)),
                     pa.array((first + at - bounds[doc]).astype(np.int32)),
                     pa.array((last - first).astype(np.int32))], [KEY, "anchor", "run", "start", "length"])
    return run


def _repeats_in_shard(width: int):
    """Stretches of the single runs in a shard whose strings also start in another run."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        size = pdf["piece"].map(len).to_numpy() + 1
        begin = np.concatenate(([0], np.cumsum(size)[:-1]))
        joined = b"\0".join(pdf["piece"]) + b"\0"
        symbols = np.frombuffer(joined, np.uint8).astype(np.int16) + 1
        symbols[begin + size - 1] = 0
        order = suffix_array(symbols, width)
        repeated = np.zeros(len(symbols) + 1, np.int8)
        repeated[:-1] = common_prefixes(symbols, order, width) >= width
        edges = np.diff(repeated, prepend=0)
        first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        owner = np.searchsorted(begin, first, "right") - 1
        out = pd.DataFrame({"anchor": pdf["anchor"].to_numpy()[owner], "run": pdf["run"].to_numpy()[owner],
                            "first": first - begin[owner], "last": last - begin[owner]})
        return out[pdf["copies"].to_numpy()[owner] == 1]
    return run


def _single_strings(width: int):
    """Every string of each run as a row of its own, known by its hash."""
    def run(batches):
        for batch in hashing.record_pieces(batches, 1 << 18):
            pieces = batch.column("piece").cast(pa.large_binary())
            bounds = np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
            data = np.frombuffer(pieces.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
            power, inverse = hashing.powers(len(data) + 1)
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
            count = np.diff(bounds) - width + 1
            owner = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            at = bounds[owner] + place
            strings = hashing.mix((total[at + width] - total[at]) * inverse[at]).view(np.int64)
            rows = batch.select(["anchor", "run", "copies"]).take(pa.array(owner))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(place), pa.array(strings)],
                                             ["anchor", "run", "copies", "first", "string"])
    return run


def _whole_characters(data: bytes, a: int, b: int) -> tuple[int, int]:
    """Widen a range of UTF-8 bytes to the characters that it touches."""
    while a > 0 and data[a] & 0xC0 == 0x80:
        a -= 1
    while b < len(data) and data[b] & 0xC0 == 0x80:
        b += 1
    return a, b


def _without_spans(whole_characters: bool):
    """Cut the covered bytes out of each text and count them."""
    def run(batches):
        for batch in batches:
            keys, ids, texts, spans = batch.columns
            rows = {"removed": [], "spans": [], "kept": []}
            for text, cover in zip(texts, spans):
                data = text.as_py().encode()
                merged = []
                for a, b in sorted((x["a"], x["b"]) for x in cover.as_py() or ()):
                    if whole_characters:
                        a, b = _whole_characters(data, a, b)
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                at = [0, *(x for pair in merged for x in pair), len(data)]
                rows["removed"].append(sum(b - a for a, b in merged))
                rows["spans"].append(len(merged))
                rows["kept"].append(b"".join(data[a:b] for a, b in zip(at[::2], at[1::2])))
            yield pa.RecordBatch.from_arrays(
                [keys, ids, pa.array([len(t) for t in rows["kept"]], pa.int64()), pa.array(rows["removed"], pa.int64()),
                 pa.array(rows["spans"], pa.int64()), pa.array(rows["kept"], pa.binary())],
                [KEY, "doc_id", "n_kept", "n_removed", "n_spans", "kept"])
    return run


def repeated_spans(spark: SparkSession, docs: DataFrame, width: int = 200, gram: int = 48,
                   shard_bytes: int = 1 << 20) -> DataFrame:
    """(key, spans): the byte ranges of each document that repeat; they may overlap."""
    texts = keyed(docs)
    runs = stored(spark, texts.mapInArrow(_anchored_runs(width, gram),
                                          f"{KEY} long, anchor long, run long, start int, length int"), "all-runs")
    often = stored(spark, runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    runs = stored(spark, runs.join(often, "anchor"), "runs")
    distinct = stored(spark, runs.groupBy("anchor", "run").agg(
        F.count("*").alias("copies"), F.min(F.struct(KEY, "start", "length")).alias("one")), "distinct-runs")
    mixed = stored(spark, distinct.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("copies").alias("least"), F.sum(F.col("one.length") + width).alias("bytes"))
        .where("n > 1 and least = 1").select("anchor", (F.col("bytes") > shard_bytes).alias("large")), "mixed-anchors")
    odd = distinct.join(mixed, "anchor").select(
        F.col(f"one.{KEY}").alias(KEY), "anchor", "large", "run", "copies", "one.start", "one.length")
    pieces = stored(spark, odd.join(texts, KEY).select(
        "anchor", "large", "run", "copies", F.substring(F.col(TEXT).cast("binary"), F.col("start") + 1,
                                                        F.col("length") + width - 1).alias("piece")), "pieces")
    total = pieces.where("not large").agg(F.sum(F.length("piece"))).first()[0] or 0
    shards = max(1, math.ceil(total / shard_bytes))
    partly = (pieces.where("not large").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
              .applyInPandas(_repeats_in_shard(width), "anchor long, run long, first long, last long"))
    strings = pieces.where("large").mapInArrow(
        _single_strings(width), "anchor long, run long, copies long, first long, string long")
    again = stored(spark, strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string"), "strings")
    singly = (strings.where("copies = 1").join(again, "string")
              .select("anchor", "run", "first", (F.col("first") + 1).alias("last")))
    whole = distinct.where("copies > 1").select("anchor", "run", F.lit(0).cast("long").alias("first"),
                                                F.col("one.length").cast("long").alias("last"))
    return (runs.join(whole.union(partly).union(singly), ["anchor", "run"])
            .select(KEY, F.struct((F.col("start") + F.col("first")).alias("a"),
                                  (F.col("start") + F.col("last") + width - 1).alias("b")).alias("span"))
            .groupBy(KEY).agg(F.collect_list("span").alias("spans")))


def remove_repeated_text(spark: SparkSession, docs: DataFrame, width: int = 200, whole_characters: bool = False,
                         **options) -> DataFrame:
    """One row per document: key, id, bytes kept and removed, removed stretches, and what is left.

    With `whole_characters`, a character that a cut would split is removed too.
    """
    spans = repeated_spans(spark, docs, width, **options)
    texts = docs.select(row_key().alias(KEY), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias(TEXT))
    return (texts.join(spans, KEY, "left").select(KEY, "doc_id", TEXT, "spans")
            .mapInArrow(_without_spans(whole_characters),
                        f"{KEY} long, doc_id long, n_kept long, n_removed long, n_spans long, kept binary"))
