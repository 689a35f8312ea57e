"""Shuffled shards, fill-in-the-middle samples and the filter audit on small rows; all texts are made up."""

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paysift.llm import fill_in_middle as fim
from paysift.llm.filter_audit import filter_interactions
from paysift.llm.shard_shuffle import shuffled_shards, write_shards

SCHEMA = "doc_id long, text string, source string, shard string, n string, part string, mask string"


def prose(n, seed, size=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["Naïve", "x1", "don't", "word"]) + str(rng.randrange(size)) for _ in range(n))


def table(spark, rows):
    """Documents with columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, s, "k", "z", "h", "c") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty and very long texts, markers, copies, a repeated row and a hot text."""
    long = prose(40_000, 1)
    made = [(1, None, None), (2, "", "a"), (3, " \n", "a"), (4, long, "b"), (5, long + " end", "b"), (6, "has <S> in it", "a"),
            (7, "aaaa" * 20_000, "b"), (8, "日本語 text ö", ""), (9, "$ one", "a"), (9, "$ one", "a"), (None, "no id", "b"), (None, None, None)]
    return made + [(i, prose(i % 300, i), f"s{i % 3}") for i in range(20, 140)] + [(i, prose(250, 5, 9999), "b") for i in range(200, 280)]


@pytest.mark.parametrize("bucket_bytes", [1 << 26, 20_000])
def test_every_row_gets_one_place_in_shards_of_equal_length(spark, rows, tmp_path, bucket_bytes):
    placed = shuffled_shards(spark, table(spark, rows), 7, bucket_bytes)
    found = placed.select("document.doc_id", "document.text", "document.source", "shard", "slot").collect()
    assert Counter(r[:3] for r in found) == Counter(rows)
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in found) == [(s, i) for s in range(7) for i in range(sizes[s])]
    hot = Counter(r["shard"] for r in found if r["doc_id"] and r["doc_id"] >= 200)
    assert len(hot) == 7
    write_shards(placed, f"{tmp_path}/out")
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(rows)


def test_few_rows_and_none_are_sharded_too(spark):
    found = shuffled_shards(spark, table(spark, [(1, "a", "s"), (2, "b", "s")]), 7).collect()
    assert sorted((r["shard"], r["slot"]) for r in found) == [(0, 0), (1, 0)]
    assert shuffled_shards(spark, table(spark, []), 7).isEmpty()


def arranged(doc_id, text):
    """The sample by the plain definition, walking every unit."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_middles_match_a_walk_over_all_units_and_can_be_undone(spark, rows):
    made = fim.fill_in_middle(table(spark, rows)).withColumn("back", fim.restored()).collect()
    want = Counter((i, *arranged(i, t or ""), t or "") for i, t, _ in rows)
    assert Counter(tuple(r) for r in made) == want
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(table(spark, [])).isEmpty()


def test_shared_passages_fall_into_the_same_chunks_and_a_full_cache_changes_nothing():
    shared = prose(5000, 3).encode()
    one, two = (fim.UnitIndex(x + shared, fim.ChunkCache()) for x in (b"start ", b"another beginning "))
    chunks = [{i.text[a:b] for a, b in zip(i.borders[:-1], i.borders[1:])} for i in (one, two)]
    assert len(chunks[0] & chunks[1]) > 0.8 * len(chunks[0])
    small = fim.UnitIndex(one.text, fim.ChunkCache(2000))
    assert all(small.cut(n) == one.cut(n) for n in range(0, int(one.units[-1]) + 2, 97))


def failed(doc, docs):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", doc[1] or "") if w]
    text = doc[1] or ""
    return {f for f, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
        "E": doc[0] is not None and any(o[0] is not None and o[0] < doc[0] and (o[1] or "") == text for o in docs)}.items() if bad}


def test_audit_matches_applying_the_filters_one_by_one(spark, rows):
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(1, 260, 3)}
    labels = spark.createDataFrame([(i, q, t) for i, (q, t) in marks.items()], "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_interactions(spark, table(spark, rows), labels).collect()}
    parts = {}
    for d in rows:
        parts.setdefault(d[2] or "", []).append((failed(d, rows), marks.get(d[0], (None, None))))
    assert len(found) == len(parts) * 120 * 5
    for part, docs in parts.items():
        shapley, want = Counter(), {}
        for order in map("".join, itertools.permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[f] += len(gone)
                want[order, step] = (len(left), len(gone), sum(f in d[0] for d in docs) - len(gone), sum(d[0] == {f} for d in docs),
                                     sum(d[1][0] == 1 for d in gone), sum(d[1][1] == 1 for d in gone))
        for (order, step), figures in want.items():
            assert found[part, order, step] == (*figures, shapley[order[step - 1]])


def test_audit_of_no_documents_is_empty(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(spark, table(spark, []), labels).isEmpty()
