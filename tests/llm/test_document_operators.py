"""The document operators against brute force on small rows; all texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from paysift.llm import class_model, language, line_quality, mixture, page_text, sketches, toxicity
from paysift.llm.decontaminate import benchmark_passages
from paysift.llm.documents import KEY, labelled_sample, maybe_among
from paysift.llm.repeated_text import remove_repeated_text
from paysift.llm.similar_documents import prefix_depth, similar_documents
from paysift.llm.suffix_array import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, size string, shard string, score string"


def words(n, seed, size=500):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(size)}é" for _ in range(n))


def table(spark, texts, start=1):
    """Documents with columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "k", "z", "h", "c")
                                  for i, t in enumerate(texts, start)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank and long texts, copies, and a row that is repeated."""
    long = words(60_000, 1, 50_000)
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t ", "en", "a", 4), (4, long, "de", "b", len(long)),
            (5, words(60, 2), "en", "b", 1), (6, words(60, 2), "en", "b", 1), (7, "a", "fr", "a", 1),
            (5, words(60, 2), "en", "b", 1), (None, "no id here", None, "a", 3), (None, None, None, None, None)]
    return spark.createDataFrame([r + ("k", "z", "h", "c") for r in rows], SCHEMA)


def labels(spark, rows=()):
    return spark.createDataFrame(list(rows), "doc_id long, quality int, toxic int")


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_suffix_array_and_prefixes_match_sorting():
    rng = np.random.default_rng(3)
    for _ in range(100):
        a = rng.integers(0, int(rng.integers(1, 6)), int(rng.integers(1, 60)))
        order = suffix_array(a, 64)
        assert list(order) == sorted(range(len(a)), key=lambda i: list(a[i:]))
    text = np.array([2, 3, 2, 3, 0])
    assert common_prefixes(text, suffix_array(text, 8), 8).tolist() == [2, 1, 2, 1, 0]


def test_near_duplicates_have_exactly_the_links_of_brute_force(spark):
    base = words(200, 5)
    texts = [base] * 3 + [base.replace(base.split()[i], f"edit{i}", 1) for i in range(0, 40)]
    texts += [" ".join(base.split()[:k]) for k in range(120, 200, 10)] + [words(80, 100 + i) for i in range(20)] + ["", None, "one two"]
    found = {r[KEY]: r for r in similar_documents(spark, table(spark, texts), block=8).collect()}
    sets = [shingles(t or "") for t in texts]
    for i, a in enumerate(sets):
        links = sum(j != i and (a == b or len(a & b) >= 0.8 * len(a | b)) for j, b in enumerate(sets))
        assert found[i + 1]["n_links"] == links
    assert sum(r["stays"] for r in found.values()) == len({r["class_id"] for r in found.values()})
    depth = prefix_depth(0.8, 16, 10, 0.99)
    assert 1 - (1 - 0.8 ** depth) ** 16 >= 0.99 > 1 - (1 - 0.8 ** (depth + 1)) ** 16


def test_the_bitmap_keeps_every_listed_row_and_drops_most_others(spark):
    rows = spark.range(200_000).withColumn("more", F.col("id") * 2)
    left = {r["id"] for r in maybe_among(rows, rows.where("id % 10 = 3").select("id"), "id").collect()}
    assert {i for i in range(200_000) if i % 10 == 3} <= left and len(left) < 21_000
    assert maybe_among(rows, rows.where("id < 0").select("id"), "id").isEmpty()


@pytest.mark.parametrize("shard_bytes", [1 << 20, 600, 1])
def test_repeated_text_matches_brute_force(spark, shard_bytes):
    shared = words(30, 7)
    texts = [words(20, i) + " " + shared[i:] + words(20, 50 + i) for i in range(6)]
    texts += [shared, shared, "ab" * 300, "é" * 90, "", None, words(80, 99)]
    raw = [(t or "").encode() for t in texts]
    width = 100
    seen = Counter(b[i:i + width] for b in raw for i in range(len(b) - width + 1))
    found = {r[KEY]: r for r in remove_repeated_text(spark, table(spark, texts), width, shard_bytes=shard_bytes).collect()}
    for key, data in enumerate(raw, 1):
        cover = np.zeros(len(data), bool)
        for i in range(len(data) - width + 1):
            cover[i:i + width] |= seen[data[i:i + width]] > 1
        assert bytes(found[key]["kept"]) == bytes(b for b, c in zip(data, cover) if not c)
        assert found[key]["n_removed"] == cover.sum()


def test_stages_keep_both_texts_of_one_id_and_replacement_characters(spark):
    passage = "é" * 5 + words(60, 7)
    # ü and ¼ end in the same byte, which so belongs to the passage
    texts = ["a\ufffdb ü" + passage + "|one", "¼" + passage + "~other \ufffd", words(40, 3)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (1, texts[1])]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "k", "z", "h", "c") for i, t in rows], SCHEMA)
    apart = docs.withColumn("text", F.when(F.col("text") == texts[0], F.lit(words(50, 4))).otherwise(F.col("text")))
    assert corpus_pipeline.drop_near_duplicates(spark, apart, "").count() == 3
    cut = sorted(r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs.dropDuplicates(), "").collect())
    assert cut == sorted(["a\ufffdb |one", "~other \ufffd", texts[2]])
    assert {r["doc_id"] for r in remove_repeated_text(spark, docs).collect()} == {1, None}


def test_benchmark_passages_are_found_and_short_quotes_are_not(spark):
    items = [words(n, 200 + n) for n in (12, 40, 41)] + ["too short", None]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    edited = items[2].split()
    edited[0] = "changed"
    texts = [words(50, 1) + " " + items[0] + " " + words(9, 2), items[1], words(30, 3) + " " + " ".join(edited),
             words(30, 4) + " " + " ".join(items[1].split()[:8]) + " " + words(30, 5), "too short", None, ""]
    found = {(r[KEY], r["item_id"]): r for r in benchmark_passages(spark, table(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (3, 2)}
    assert found[1, 0]["similarity"] == 1 and found[1, 0]["first_word"] == 50
    assert found[3, 2]["similarity"] == pytest.approx(36 / 38)


def test_targets_stop_at_three_times_a_source_and_share_the_rest():
    sizes = {"a": 100, "b": 10, "c": 100, None: 50}
    targets = mixture.share_targets(sizes)
    assert targets["b"] == 30 and sum(targets.values()) == pytest.approx(260)
    assert targets["c"] == pytest.approx(3 * targets["a"]) and targets[None] == pytest.approx(targets["a"])


def test_shard_quotas_partition_every_source():
    blocks = np.array([17, 0, 40, 3])
    parts = [mixture.shard_quotas(blocks, i, 7, 1) for i in range(7)]
    for s, n in enumerate(blocks):
        assert sorted(x for first, size in parts for x in range(first[s], first[s] + size[s])) == list(range(n))
    assert {int(size.sum()) for _, size in parts} <= {8, 9}


def test_mixture_meets_targets_and_repeats(spark):
    docs = table(spark, [words(5 + i % 40, i) for i in range(200)])
    options = {"block_words": 200, "shard_words": 700}
    drawn = mixture.draw_mixture(spark, docs, **options).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    by = drawn.groupby("source").agg({"taken": "sum", "target": "first"})
    assert (by["taken"] - by["target"]).abs().max() <= 1 and (drawn["taken"] <= 3 * drawn["size"]).all()
    mixed = mixture.mixed_documents(spark, docs, **options).toPandas()
    assert sum(len(t.split()) for t in mixed["text"]) == drawn["taken"].sum() and mixed["shard"].nunique() > 3
    again = mixture.draw_mixture(spark, docs.repartition(7), **options).toPandas().set_index("doc_id")["taken"]
    assert again.sort_index().equals(drawn.set_index("doc_id")["taken"].sort_index())


def test_mixture_takes_one_long_text_among_empty_ones(spark):
    docs = table(spark, [words(1000, i) for i in range(3)] + [""] * 30 + [None] * 6)
    drawn = mixture.draw_mixture(spark, docs, block_words=20, shard_words=700).toPandas()
    taken = drawn.set_index("doc_id")["taken"]
    assert len(drawn) == 39 and sorted(taken[[1, 2, 3]]) == [500, 1000, 1500] and taken.sum() == 3000


def test_sketches_estimate_and_merge(spark):
    a, b = words(900, 1, 10 ** 6), words(900, 2, 10 ** 6)
    rows = spark.createDataFrame([("x", a, a + " " + b), ("x", b, a), ("e", None, ""), ("s", "one two", "ONE  two")], "g string, a string, b string")
    both = sketches.with_sketches(rows, {"a": "p", "b": "q"})
    got = both.select(sketches.resemblance("p", "q"), sketches.containment("p", "q"), sketches.distinct_shingles("q")).collect()
    assert got[0][0] == pytest.approx(0.5, abs=0.15) and got[0][1] == pytest.approx(1, abs=0.2)
    assert got[0][2] == pytest.approx(1796, rel=0.3) and got[1][0] < 0.05 and got[2][0] == 1 and got[3][0] == 1
    merged = sketches.merge_sketches(both, "g", "p").where("g = 'x'").first()["p"]
    assert merged == sorted({h for r in both.where("g = 'x'").collect() for h in r["p"]})[:128]


def test_identity_penalty_protects_neutral_mentions():
    rng = random.Random(4)
    texts, y = [], []
    for i in range(600):
        toxic = i % 3 == 0
        named = rng.random() < (0.8 if toxic else 0.1)
        insult = "stupid" if toxic and rng.random() < 0.7 else ""
        texts.append(f"{words(8, i, 60)} {'muslim' if named else ''} {insult}")
        y.append(int(toxic))
    neutral = pa.array(["the muslim family w1é", "the christian family w1é"])
    gap = [abs(np.subtract(*toxicity.fit(texts, np.array(y), penalty=p).score(neutral)[0])) for p in (0, 100)]
    assert gap[1] < 0.3 * gap[0]
    assert toxicity.fit(texts, np.array(y)).score(pa.array(["you stupid"]))[0][0] > 0.5


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    score, moves, lines = rng.normal(size=5), rng.normal(size=(2, 2)), np.array([0, 3, 4, 5])
    chance, pairs = line_quality.forward_backward(score, lines, moves)
    weight, good, count = 0, np.zeros(3), np.zeros((2, 2))
    for path in np.ndindex(2, 2, 2):
        p = np.exp(np.dot(path, score[:3]) + moves[path[0], path[1]] + moves[path[1], path[2]])
        weight, good = weight + p, good + p * np.array(path)
        for a, b in zip(path, path[1:]):
            count[a, b] += p
    assert np.allclose(chance[:3], good / weight) and np.allclose(pairs, count / weight)
    assert np.allclose(chance[3:], 1 / (1 + np.exp(-score[3:])))


def test_quality_and_language_learn_made_up_labels():
    good = ["\n".join(words(9, 10 * i + j) for j in range(4)) for i in range(80)]
    bad = ["\n".join(words(9, 10 * i + j).replace("é", "$$$").upper() for j in range(4)) for i in range(80)]
    model = line_quality.fit(good[:60] + bad[:60], np.repeat([1, 0], 60), steps=60)
    assert model.score(pa.array(good[60:]))[0].min() > 0.5 > model.score(pa.array(bad[60:]))[0].max()
    named = language.fit([t.replace("w", "sch") for t in good[:60]] + good[:60], ["de"] * 60 + ["en"] * 60, steps=120)
    assert named.score(pa.array([good[70].replace("w", "sch"), good[71]]))[0].tolist() == ["de", "en"]


def test_an_even_sample_holds_rare_labels(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"),
                                    F.when(F.col("id") % 2500 == 7, "rare").otherwise("common").alias("lang"))
    sample = labelled_sample(docs, docs, "lang", 4, 9, 40, even=True)
    assert {r["_label"]: r["count"] for r in sample.groupBy("_label").count().collect()} == {"rare": 2, "common": 38}
    assert "WindowGroupLimit" in sample._jdf.queryExecution().executedPlan().toString()


def test_class_model_counts_and_beats_the_base(spark):
    texts = [" ".join(random.Random(i).choice(("red", "blue") if j % 2 else ("cat", "dog")) for j in range(60)) for i in range(40)]
    docs = table(spark, texts + ["Cat zebra", None])
    for held in (10 ** 6, 4):
        rows = {r["doc_id"]: r for r in class_model.score_texts(spark, docs, docs.where("doc_id <= 40"), clustered=5, classes=3, held=held).collect()}
        assert rows[1]["n_tokens"] == 61 and rows[1]["train_tokens"] == 40 * 61 and rows[1]["score"] > rows[1]["base_score"] + 10
        assert rows[41]["n_known"] == 2 and rows[42]["n_tokens"] == 1
        base = np.log10((40 + .5) / (2440 + .5 * 6))
        assert rows[42]["base_score"] == pytest.approx(base)


def test_class_model_learns_classes_of_rare_words(spark):
    texts = [" ".join(f"{'colour' if j % 2 else 'animal'}{random.Random(100 * i + j).randrange(60)}" for j in range(60)) for i in range(60)]
    docs = table(spark, texts + ["animal1 zebra colour2 zebra zebra"])
    found = [{r["doc_id"]: r for r in class_model.score_texts(spark, docs, docs.where("doc_id <= 50"), clustered=13, classes=3, held=held).collect()}
             for held in (10 ** 6, 40, 1)]
    gain = [found[0][i]["score"] - found[0][i]["base_score"] for i in range(51, 61)]
    assert min(gain) > 0.2 * 61
    for other in found[1:]:
        for i, row in other.items():
            assert row["n_known"] == found[0][i]["n_known"]
            assert row["score"] == pytest.approx(found[0][i]["score"]) and row["base_score"] == pytest.approx(found[0][i]["base_score"])


def test_pages_lose_markup_and_repeated_blocks(spark):
    page = ('<html><head><title>t</title></head><body><nav>menu</nav><div class="ad">buy</div>{0}<p>{1}</p><p>Read our daily letter '
            'with many good stories for you and all your friends</p><footer>end</footer></body></html>')
    rows = [(i, f"http://h.example/{i}", page.format("", words(40, i))) for i in range(8)]
    rows += [(20, "http://x.example", "<article><h1>A &amp; B</h1><p>one<br>two<p>three<div class=comments><article>no</article></div></article><p>out"),
             (21, None, None), (22, "not a url", ""), (22, "not a url", "")]
    got = [(r["page_id"], r["text"]) for r in page_text.page_texts(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(got) == sorted([(i, words(40, i)) for i in range(8)] + [(20, "A & B\n\none two\n\nthree"), (21, ""), (22, ""), (22, "")])


def test_page_texts_do_not_depend_on_how_a_host_is_dealt(spark):
    # made-up pages: a notice on every page, one on 1 in 12, one on 1 in 60, one in most articles, and copies of a text
    notices = {1: words(12, 901), 12: words(12, 902), 60: words(12, 903)}
    rows = []
    for i in range(240):
        body = "".join(f"<p>{t}</p>" for k, t in notices.items() if i % k == 0)
        own = words(40, 7 if i % 5 == 0 else i)
        rows.append((i, "http://big.example/", f"<article><p>{own}</p><p>{words(12, 904 + (i % 10 == 0))}</p></article>" if i % 4 else f"<p>{own}</p>{body}"))
    rows += [(i, "http://small.example/", f"<p>{words(40, i)}</p><p>{notices[1]}</p>") for i in range(300, 304)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    whole, dealt = ({r["page_id"]: r["text"] for r in page_text.page_texts(spark, pages, size).collect()} for size in (1 << 30, 5000))
    assert whole == dealt and len(whole) == 244
    assert whole[12] == words(40, 12) and whole[60] == f"{words(40, 7)}\n\n{notices[60]}" and whole[1] == words(40, 1)


@pytest.mark.parametrize("page, text", [
    ('<body class="home no-sidebar"><p>all of it</p></body>', ["all of it"]),
    ('<body class="sidebar"><p>all of it</p></body>', ["all of it"]),
    ('<article class="post comments-open comments"><p>story</p></article>', ["story"]),
    ('<section id="related-work"><h2 id="search">Search trees</h2><p>text</p></section><h2 id="related">More</h2>', ["Search trees", "text", "More"]),
    ('<article><p class="notice">skip <b>this</b><p>one<p class="notice">skip</article>', ["one"]),
    ('<div><p class="notice">skip</div>two<div class="cookie-notice">skip</div>', ["two"]),
    ('<ul><li class="ad">skip<ul><li>skip<li>skip</ul>skip<li>one<li class="ad">skip</ul><p>two', ["one", "two"]),
    ('<article>story<section id="comments">skip</section><div class="comments-area">skip</div><ol class="comment-list"><li>skip</ol></article>', ["story"]),
    ('<main><p>story</p><article class="comment even depth-1"><p>skip</p></article></main><article class="comment-body">skip</article>', ["story"]),
    ('one<div class="site-footer">skip</div><div class="ad-slot">skip</div><div class="cookieBar">skip</div><div id="ad-300x250">skip</div>', ["one"]),
    ('<div class="search-trees">one</div><div class="has-sidebar">two</div><div class="comments-open">three</div><p class="adder">four', ["one", "two", "three", "four"]),
    ('<div data-id="ad">one</div><div id="footer">skip</div><section class="related">skip</section>', ["one"]),
])
def test_only_whole_names_mark_boilerplate_and_it_ends_where_html_ends_it(page, text):
    assert page_text.candidate_blocks(page)[0] == text


def _folder(spark, tmp_path, docs):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels(spark, [(i, i % 2, 0) for i in range(1, 8)]).write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, words(30, 3)), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("empty", [False, True])
def test_stages_and_scores_take_odd_rows(spark, tmp_path, odd, empty):
    docs = odd.limit(0) if empty else odd
    folder = _folder(spark, tmp_path, docs)
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, kept, folder)
        out.write.parquet(f"{tmp_path}/{name}")
        kept = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "mixture":
            assert kept.columns == docs.columns
        if name == "near_duplicates" and not empty:
            assert kept.where("doc_id in (5, 6)").count() == 1 and kept.where("_key = 'k'").count() == kept.count()
    from paysift.llm import queries
    for query in (queries.toxicity_scores, queries.quality_scores, queries.language_scores, queries.class_model_scores, queries.source_mixture):
        assert query(spark, folder).count() == docs.count()
