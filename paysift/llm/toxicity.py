"""A toxicity classifier that does not learn to distrust mentions of groups of people.

A logistic model over the presence of words and word stems is trained on labelled texts.
For every text that names an identity group, a copy is made with the group swapped for
another one; the training loss adds a penalty on the squared change of the score between
the two, so that the group's name itself cannot carry the verdict.

Null and empty texts have no features and get the model's base rate.  Without labels, or
with labels of one kind only, every text gets the smoothed share of toxic labels.
"""

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paysift.llm import hashing
from paysift.llm.documents import TEXT, fit_in_task, labelled_sample, score_texts

#: Names of groups; a word is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("man", "woman"), ("men", "women"), ("boy", "girl"), ("male", "female"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual"),
    ("immigrant", "native"), ("immigrants", "natives"), ("disabled", "deaf", "blind"),
)
STEMS = (0, 4, 5)
CHUNK = 500


@dataclass
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        x = np.full(len(texts), self.bias)
        doc, column = _present(texts, self.features)
        np.add.at(x, doc, self.weights[column])
        return [1 / (1 + np.exp(-np.clip(x, -500, 500)))]


def _hashed(texts: pa.Array):
    """(hashes, offsets) of whole words and of stems, each kind hashed apart from the others."""
    data, bounds = hashing.text_bytes(texts)
    for stem in STEMS:
        h, at = hashing.word_hashes(data, bounds, stem)
        yield h ^ np.uint64(stem * 0x1000193), at


def _present(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, feature) pairs, for features in the sorted list only."""
    pairs = []
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    table = np.full(1 << 16, -1)
    table[(features & np.uint64(0xFFFF)).astype(np.int64)] = 1
    for h, at in _hashed(texts):
        maybe = np.flatnonzero(table[(h & np.uint64(0xFFFF)).astype(np.int64)] > 0)
        column = np.minimum(np.searchsorted(features, h[maybe]), len(features) - 1)
        hit = features[column] == h[maybe]
        doc = np.searchsorted(at, maybe[hit], "right") - 1
        pairs.append(doc * len(features) + column[hit])
    both = np.unique(np.concatenate(pairs))
    return both // len(features), both % len(features)


def _telling_features(texts: pa.Array, labels: np.ndarray, most: int) -> np.ndarray:
    """The features whose share differs most between the classes, by a two-proportion z score."""
    seen = pd.DataFrame({"size": [], "sum": []})
    for at in range(0, len(labels), CHUNK):
        parts = [seen] if len(seen) else []
        for h, words in _hashed(texts.slice(at, CHUNK)):
            doc = np.repeat(np.arange(len(words) - 1), np.diff(words))
            frame = pd.DataFrame({"h": h, "d": doc}).drop_duplicates()
            parts.append(frame.assign(y=labels[at:at + CHUNK][frame["d"]]).groupby("h")["y"].agg(["size", "sum"]))
        seen = pd.concat(parts).groupby(level=0).sum()
    seen = seen[seen["size"] >= 3]
    n, toxic = len(labels), labels.sum()
    share = seen["size"] / n
    gap = seen["sum"] / toxic - (seen["size"] - seen["sum"]) / (n - toxic)
    z = gap.abs() / np.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic)) + 1e-12)
    return np.sort(z.nlargest(most).index.to_numpy(np.uint64))


def swap_identities(text: str) -> str:
    """The text with every group name replaced by another name of the same kind."""
    return _IDENTITY.sub(lambda m: _SWAP[m[0].lower()], text)


_SWAP = {a: b for row in IDENTITY_TERMS for a, b in zip(row, row[1:] + row[:1])}
_IDENTITY = re.compile(r"(?<!\S)(?:" + "|".join(_SWAP) + r")(?!\w)", re.I)


def fit(texts: list[str], labels: np.ndarray, penalty: float = 10.0, features: int = 1024,
        ridge: float = 1e-3, steps: int = 300) -> ToxicityModel:
    """Minimise log loss + ridge + penalty * mean squared score change under identity swaps."""
    labels = np.asarray(labels, float)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(rate / (1 - rate))))
    arrow = pa.array(texts, pa.large_string())
    chosen = _telling_features(arrow, labels, features)

    def matrix(column):
        x = np.zeros((len(column), len(chosen)), np.float32)
        for at in range(0, len(column), CHUNK):
            x[at:at + CHUNK][_present(column.slice(at, CHUNK), chosen)] = 1
        return x

    x = matrix(arrow)
    named = [i for i, t in enumerate(texts) if _IDENTITY.search(t)]
    change = matrix(pa.array([swap_identities(texts[i]) for i in named], pa.large_string())) - x[named]
    w, bias = np.zeros(len(chosen) + 1, np.float32), float(np.log(rate / (1 - rate)))
    w[-1] = bias
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -50, 50))) - labels
        slope = np.append(x.T @ error.astype(np.float32) / len(labels) + ridge * w[:-1], error.mean())
        if named:
            slope[:-1] += 2 * penalty * change.T @ (change @ w[:-1]) / len(named)
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope ** 2
        w -= (0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return ToxicityModel(chosen, w[:-1].astype(float), float(w[-1]))


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 6_000, folds: int = 5,
                   held_out: int = 0) -> ToxicityModel:
    """Fit on at most `rows` labelled documents (about 25 MB of text) outside the held-out fold."""
    sample = labelled_sample(docs, labels, "toxic", folds, held_out, rows)
    return fit_in_task(sample, lambda table: fit(table[TEXT].to_pylist(), table["_label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row."""
    return score_texts(docs.select("doc_id", F.col("text").alias(TEXT)), model.score, {"score": pa.float64()})
