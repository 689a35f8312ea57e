"""Main text of web pages, with boilerplate found by comparing the pages of a host.

Markup first gives each page's candidate blocks: text outside menus, footers, adverts,
forms and the like, and inside the article where the page marks one.  The candidate blocks
of a host's pages then form one token stream.  Sorting its suffixes shows which runs of
tokens repeat on distinct pages; blocks that such runs cover are boilerplate, the rest is
the page's own text.  Pages with the same text count as one, so copied articles stay.

A large host is dealt into shards by page.  The pages that a run is on are counted over all
shards, so a host's texts don't depend on how it is dealt.  Null or empty pages have an empty
text; rows are neither joined nor dropped.
"""

import html
import math
import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from paysift.llm import hashing
from paysift.llm.documents import stored

_TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|head|iframe|textarea)\b.*?(?:</\1\s*>|$)"""
                    r"""|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*)/?>|<[!?][^>]*>""", re.S | re.I)
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
OUTER = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "select"}
KEPT = {"html", "body", "main", "article"}
TITLED = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be left out: the start tags that end them, and the elements around them whose end does.
IMPLIED = {"p": (BLOCKS, BLOCKS - {"p"}), "li": ({"li"}, {"ul", "ol", "menu"}),
           "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"})}
_NAMES = re.compile(r"""(?<![\w:-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Words that name boilerplate, and words that only say where or in what box something stands.
COMMENT = set("comment comments reply replies respond".split())
OUTER_WORDS = COMMENT | set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "sidebar complementary footer contentinfo cookie cookies notice notices consent newsletter subscribe related share "
    "social breadcrumb breadcrumbs popup modal login signup search".split())
PLACE_WORDS = set(
    "area bar block body bottom box column container content desktop entry fixed form global header holder inner item items "
    "left link links list main mobile outer page panel post primary reader region right row secondary section site slot "
    "sticky thread top unit user widget wrap wrapper x zone".split())


RUN = 8      # tokens of a run
COMMON = 20  # a run can be boilerplate if it is on one in so many pages


@lru_cache(1 << 14)
def _name_words(name: str) -> frozenset[str]:
    """The boilerplate words of a class, id or role, if its other parts are only places or numbers."""
    parts = {w.lower() for w in re.findall(r"[^\W\d_]?[^\W\d_A-Z]+|[A-Z]+|\d+", name)}
    found = parts & OUTER_WORDS
    return frozenset(found if all(w in PLACE_WORDS or w.isdigit() for w in parts - found) else ())


def _named_outer(tag: str, attributes: str, within: bool) -> bool:
    """Whether a class, id or role says that the element is not content.

    Ids of headings name their topic, and so do those of sections unless they say comments.
    An article is a reader's comment if its class says so and the page's article came before
    or around it (`within`).
    """
    if tag in KEPT and not (tag == "article" and within):
        return False
    for kind, *value in _NAMES.findall(attributes):
        for name in "".join(value).split():
            words = _name_words(name)
            if tag == "article":
                words = words & {"comment", "reply"}
            elif kind.lower() == "id" and tag in TITLED:
                words = words & COMMENT if tag == "section" else ()
            if words:
                return True
    return False


def candidate_blocks(page: str) -> tuple[list[str], bool]:
    """Blocks of text that may be content, and whether the page marks its article."""
    blocks, text, at = [], [], 0
    inside, marked, skipped, depth = 0, False, "", 0

    def close():
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((words, inside > 0))
        text.clear()

    for m in _TOKEN.finditer(page):
        if not skipped:
            text.append(page[at:m.start()])
        at = m.end()
        tag, ends = (m[3] or "").lower(), bool(m[2])
        if not tag:
            continue
        main = tag in ("article", "main")
        outer = not ends and tag not in VOID and (
            tag in OUTER or tag == "header" and not inside
            or _named_outer(tag, m[4], marked))
        if skipped in IMPLIED:
            beside, around = IMPLIED[skipped]
            if depth == 1 and tag in (around if ends else beside):
                skipped = ""
        if skipped and not (main and not ends and not outer and not marked):
            if tag in IMPLIED[skipped][1] if skipped in IMPLIED and (depth > 1 or not ends) else tag == skipped:
                depth += -1 if ends else 1
                skipped = skipped if depth else ""
            continue
        skipped = ""
        if tag == "br":
            text.append(" ")
        if tag in BLOCKS:
            close()
        if outer:
            close()
            skipped, depth = tag, 1
        elif main:
            inside, marked = max(0, inside + (-1 if ends else 1)), True
    if not skipped:
        text.append(page[at:])
    close()
    return [b for b, own in blocks if own or not marked], marked


def _parse(batches):
    for batch in hashing.record_pieces(batches):
        found = [candidate_blocks(x.as_py() or "") for x in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(["\n\n".join(b) for b, _ in found], pa.string()),
             pa.array([m for _, m in found], pa.bool_())], ["page_id", "url", "site", "text", "marked"])


def repeated_tokens(tokens: np.ndarray, page: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first `run` tokens (a power of two), doubling the compared
    length; return each position's group of equal beginnings and its number of pages.

    Suffixes do not reach into the next page.
    """
    n = len(tokens)
    rank = np.unique(tokens, return_inverse=True)[1]
    step = 1
    while step < run:
        ahead = np.arange(n, 2 * n)
        ahead[:n - step] = np.where(page[step:] == page[:n - step], rank[step:], ahead[:n - step])
        rank = np.unique(rank * (2 * n) + ahead, return_inverse=True)[1]
        step *= 2
    pairs = np.unique(rank * (int(page.max(initial=0)) + 1) + page)
    return rank, np.bincount(pairs // (int(page.max(initial=0)) + 1), minlength=n)


def run_hashes(tokens: np.ndarray, page: np.ndarray) -> np.ndarray:
    """A hash of the run of tokens from each position on, the same on every machine; 0 where its page ends sooner."""
    runs = np.zeros(len(tokens), np.uint64)
    n = max(0, len(tokens) - RUN + 1)
    for k in range(RUN if n else 0):
        runs[:n] = hashing.mix(runs[:n] + tokens[k:k + n])
    runs[:n][page[len(page) - n:] != page[:n]] = 0
    return runs.view(np.int64)


def _tokens(pages: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The token stream of some pages: word hashes, where each block begins, and each block's and token's page."""
    words, at = hashing.word_hashes(*hashing.text_bytes(pa.array([b for p in pages for b in p], pa.large_string())))
    owner = np.repeat(np.arange(len(pages)), [len(p) for p in pages])
    return words, at, owner, np.repeat(owner, np.diff(at))


def own_blocks(pages: list[list[str]], marked: list[bool], host: tuple[int, np.ndarray, np.ndarray] | None = None,
               everywhere: float = 0.5) -> list[list[str]]:
    """Drop each page's blocks that are mostly covered by runs repeated on the host.

    A run must be on one in 20 of the distinct pages (two at least), or on half of them (three at
    least) to count inside a marked article.  A page that would lose most of its text is a
    copy, and keeps it.  If these are not all pages of the host, `host` gives its number of
    distinct pages, its common runs in order, and the number of pages that each is on.
    """
    keys = [("\n\n".join(p), m) for p, m in zip(pages, marked)]
    first = sorted({k: i for i, k in reversed(list(enumerate(keys)))}.values())
    total = host[0] if host else len(first)
    words, at, owner, page = _tokens([pages[i] for i in first])
    if total < 2 or not len(words):
        return pages
    if host:
        runs = run_hashes(words, page)
        place = np.minimum(np.searchsorted(host[1], runs), len(host[1]) - 1)
        on = np.where(host[1][place] == runs, host[2][place], 0)
    else:
        group, spread = repeated_tokens(words, page, RUN)
        on = spread[group]
    strict = np.array([marked[i] for i in first])[page]
    least = np.where(strict, max(3, everywhere * total), max(2, total / COMMON))
    begins = np.concatenate((on >= least, [0])).astype(np.int64)
    opened = np.cumsum(begins)
    covered = opened[:-1] - np.concatenate((np.zeros(RUN, np.int64), opened))[:len(words)] > 0
    before = np.concatenate(([0], np.cumsum(covered)))
    share = (before[at[1:]] - before[at[:-1]]) / np.maximum(np.diff(at), 1)
    size, lost = np.bincount(owner, np.diff(at), len(first)), np.bincount(owner, np.diff(at) * (share > 0.5), len(first))
    drop = (share > 0.5) & (lost <= 0.8 * size)[owner]
    kept = {keys[i]: [b for b, d in zip(pages[i], drop[a:z]) if not d] for i, a, z in zip(
        first, np.searchsorted(owner, np.arange(len(first))), np.searchsorted(owner, np.arange(len(first)), "right"))}
    return [kept[k] for k in keys]


def _blocks(texts) -> list[list[str]]:
    return [t.split("\n\n") if t else [] for t in texts]


def _clean(pdf: pd.DataFrame, common: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.reset_index(drop=True)
    text, marked, shards = (pdf[c].to_numpy() for c in ("text", "marked", "shards"))
    text = text.astype(object)
    known = {k: g.sort_values("run") for k, g in common.groupby(["site", "shard"])}
    for key, rows in pdf.groupby(["site", "shard"]).indices.items():
        host = None
        if shards[rows[0]] > 1:
            if key not in known:
                continue
            host = known[key]["host_pages"].iloc[0], known[key]["run"].to_numpy(), known[key]["pages"].to_numpy()
        for r, blocks in zip(rows, own_blocks(_blocks(text[rows]), marked[rows].tolist(), host)):
            text[r] = "\n\n".join(blocks)
    return pdf[["page_id", "url"]].assign(text=text)


# --- runs of a host that is dealt into shards ----------------------------------------------

def _digests(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.loc[pdf["shards"] > 1, ["pack", "site", "shard", "digest"]].drop_duplicates()


def _counted_here(pdf: pd.DataFrame, elsewhere: pd.DataFrame):
    """Site, shard and distinct texts of each shard, without those that another shard counts."""
    mine = pdf[pdf["shards"] > 1].drop_duplicates(["site", "shard", "digest"])
    for key, rows in mine.groupby(["site", "shard"]):
        other = elsewhere.loc[(elsewhere["site"] == key[0]) & (elsewhere["shard"] == key[1]), "value"]
        yield *key, _blocks(rows.loc[~rows["digest"].isin(other), "text"])


def _frequent(pdf: pd.DataFrame, elsewhere: pd.DataFrame) -> pd.DataFrame:
    """Runs on one in 20 of a shard's pages, and on how many pages more than runs that are not."""
    found = [pd.DataFrame({"site": pd.Series([], dtype=object), "run": np.zeros(0, np.int64), "over": np.zeros(0, np.int64)})]
    for site, _, pages in _counted_here(pdf, elsewhere):
        words, _, _, page = _tokens(pages)
        if len(words):
            group, spread = repeated_tokens(words, page, RUN)
            over, runs = spread[group] - (len(pages) - 1) // COMMON, run_hashes(words, page)
            runs, at = np.unique(np.where(over > 0, runs, 0), return_index=True)
            found.append(pd.DataFrame({"site": site, "run": runs, "over": over[at]})[runs != 0])
    return pd.concat(found)


def _pages_of_runs(pdf: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """On how many of a shard's pages the runs are that are asked for."""
    found = [pd.DataFrame({"site": pd.Series([], dtype=object), "run": np.zeros(0, np.int64), "pages": np.zeros(0, np.int64)})]
    for site, shard, pages in _counted_here(pdf, asked[~asked["is_run"]]):
        words, _, _, page = _tokens(pages)
        runs = run_hashes(words, page)
        hit = np.isin(runs, asked.loc[asked["is_run"] & (asked["site"] == site) & (asked["shard"] == shard), "value"])
        each = pd.DataFrame({"run": runs[hit], "page": page[hit]}).drop_duplicates().groupby("run").size()
        found.append(pd.DataFrame({"site": site, "run": each.index.to_numpy(np.int64), "pages": each.to_numpy(np.int64)}))
    return pd.concat(found)


def _common_runs(dealt: DataFrame, large: DataFrame, pack: Column) -> DataFrame:
    """Runs on one in 20 of a large host's distinct pages, with their number of pages, for each of its shards.

    Such a run is on one in 20 pages of some shard.  So each shard names its frequent runs, and
    all shards then count those that can still reach the number.  A text that several shards
    hold is counted in the first.  The pages are shuffled once, as every step groups them alike.
    """
    shards = dealt.groupBy("pack")
    texts = (shards.applyInPandas(_digests, "pack long, site string, shard int, digest long")
             .withColumn("first", F.min("shard").over(Window.partitionBy("site", "digest"))))
    elsewhere = texts.where("shard <> first").select("pack", "site", "shard", F.col("digest").alias("value"), F.lit(False).alias("is_run"))
    hosts = (texts.where("shard = first").groupBy("site", "shard").agg(F.count("*").alias("n"))
             .groupBy("site").agg(F.sum("n").alias("host_pages"), F.sum(F.floor((F.col("n") - 1) / COMMON)).alias("below")))
    least = F.greatest(F.lit(2), F.col("host_pages") / COMMON)
    for_shards = lambda runs: (runs.join(large, "site").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
                               .withColumn("pack", pack))
    frequent = (shards.cogroup(elsewhere.groupBy("pack")).applyInPandas(_frequent, "site string, run long, over long")
                .groupBy("site", "run").agg(F.sum("over").alias("over")).join(hosts, "site").where(F.col("over") + F.col("below") >= least))
    asked = for_shards(frequent).select("pack", "site", "shard", F.col("run").alias("value"), F.lit(True).alias("is_run"))
    counts = (shards.cogroup(elsewhere.union(asked).groupBy("pack")).applyInPandas(_pages_of_runs, "site string, run long, pages long")
              .groupBy("site", "run").agg(F.sum("pages").alias("pages")).join(hosts, "site").where(F.col("pages") >= least))
    return for_shards(counts).select("pack", "site", "shard", "run", "pages", "host_pages")


def page_texts(spark: SparkSession, pages: DataFrame, shard_bytes: int = 8 << 20) -> DataFrame:
    """(page_id, url, text) for every row of pages (page_id, url, html)."""
    site = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", site.alias("site"), F.coalesce("html", F.lit("")).alias("html"))
    size = stored(spark, rows.groupBy("site").agg(F.sum(F.length("html")).alias("size")), "sites")
    total = size.agg(F.sum("size")).first()[0] or 0
    large = stored(spark, size.where(F.col("size") > shard_bytes)
                   .select("site", F.ceil(F.col("size") / shard_bytes).cast("int").alias("shards")), "large-sites")
    parsed = rows.mapInArrow(_parse, "page_id long, url string, site string, text string, marked boolean")
    pack = F.pmod(F.xxhash64("site", "shard"), F.lit(max(1, math.ceil(total / shard_bytes))))
    dealt = (parsed.join(large, "site", "left").withColumn("shards", F.coalesce("shards", F.lit(1)))
             .withColumn("shard", F.pmod(F.xxhash64("page_id", "url"), "shards").cast("int"))
             .withColumns({"pack": pack, "digest": F.xxhash64("text", "marked")}))
    common = (spark.createDataFrame([], "pack long, site string, shard int, run long, pages long, host_pages long")
              if large.isEmpty() else _common_runs(dealt, large, pack))
    return dealt.groupBy("pack").cogroup(common.groupBy("pack")).applyInPandas(_clean, "page_id long, url string, text string")
