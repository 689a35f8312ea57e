"""Document quality from its lines: a linear-chain conditional random field.

Every line is labelled good or bad from its own features and those of the lines beside it;
transition weights make neighbouring labels agree.  Lines are trained with their document's
label.  Forward-backward gives each line's chance of being good; their mean, weighted by
line length, is mapped to a probability of the good label.

A null or empty text is one empty line.  Without labels, or with labels of one kind only,
every text gets the smoothed share of good labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paysift.llm import hashing
from paysift.llm.documents import TEXT, labelled_sample, score_texts


def _bytes(text: str) -> np.ndarray:
    found = np.zeros(256, np.int32)
    found[list(text.encode())] = 1
    return found


UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
KINDS = (UPPER, _bytes("0123456789"), _bytes("#$%&*@^~_=+<>{}[]\\/"), _bytes("|"), _bytes("!"),
         _bytes(".,;:?'\"()-"), hashing.SPACE.astype(np.int32))
OWN = len(KINDS) + 5


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, line lengths, offsets of each document's lines)."""
    data, bounds = hashing.text_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    owner = np.searchsorted(bounds, breaks, "right") - 1
    inside = (owner < len(texts)) & (breaks > bounds[np.minimum(owner, len(texts) - 1)])
    start = np.concatenate((bounds[:-1], breaks[inside]))
    doc = np.concatenate((np.arange(len(texts)), owner[inside]))
    order = np.lexsort((start, doc))
    start, doc = start[order], doc[order]
    lines = np.searchsorted(doc, np.arange(len(texts) + 1))
    end = np.append(start[1:], len(data))
    end[lines[1:] - 1] = bounds[1:]
    length = end - start
    columns = []
    for kind in KINDS:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        columns.append((total[end] - total[start]) / np.maximum(length, 1))
    words, at = hashing.word_hashes(data, np.append(start, len(data)))
    n = np.diff(at)
    again = np.concatenate(([0], np.cumsum(np.append(False, words[1:] == words[:-1])))) if len(words) else np.zeros(1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words, dtype=np.uint64)))
    content = hashing.mix(sums[at[1:]] - sums[at[:-1]]) + doc.astype(np.uint64)
    _, first = np.unique(content, return_index=True)
    seen = np.ones(len(doc))
    seen[first] = 0
    columns += [np.log1p(length) / 5, np.minimum(length / np.maximum(n, 1), 20) / 10,
                (again[at[1:]] - again[at[:-1]]) / np.maximum(n, 1), seen, n == 0]
    own = np.column_stack(columns).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[lines[:-1]], after[lines[1:] - 1] = 0, 0
    return np.column_stack((own, before, after, np.ones(len(own)))), length, lines


def forward_backward(good: np.ndarray, lines: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of the good label per line, and the expected number of each label transition.

    `good` holds the score of label 1 over label 0.  All documents advance together.
    """
    size = np.diff(lines)
    order = np.argsort(-size, kind="stable")
    first, size = lines[:-1][order], size[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), "left")
    score = np.column_stack((np.zeros(len(good)), good))
    ahead, back = score.copy(), np.zeros_like(score)
    for t in range(1, longest):
        rows = first[:active[t]] + t
        ahead[rows] += np.logaddexp(ahead[rows - 1, :1] + moves[0], ahead[rows - 1, 1:] + moves[1])
    for t in range(longest - 1, 0, -1):
        rows = first[:active[t]] + t
        onward = score[rows] + back[rows]
        back[rows - 1] = np.logaddexp(onward[:, :1] + moves[:, 0], onward[:, 1:] + moves[:, 1])
    both = ahead + back
    whole = np.logaddexp(both[:, 0], both[:, 1])
    later = np.ones(len(good), bool)
    later[lines[:-1]] = False
    i = np.flatnonzero(later)
    pairs = ahead[i - 1][:, :, None] + moves + (score[i] + back[i])[:, None, :] - whole[i][:, None, None]
    return np.exp(both[:, 1] - whole), np.exp(pairs).sum(axis=0)


def _document_means(chance, length, lines):
    weight = length + 1.0
    return np.add.reduceat(chance * weight, lines[:-1]) / np.add.reduceat(weight, lines[:-1])


@dataclass
class LineModel:
    weights: np.ndarray
    moves: np.ndarray
    slope: float
    bias: float

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(self.weights):
            return [np.full(len(texts), 1 / (1 + np.exp(-self.bias)))]
        x, length, lines = line_features(texts)
        mean = _document_means(forward_backward(x @ self.weights, lines, self.moves)[0], length, lines)
        return [1 / (1 + np.exp(-(self.slope * mean + self.bias)))]


def fit(texts: list[str], labels: np.ndarray, steps: int = 200, ridge: float = 1e-4) -> LineModel:
    """Maximise the likelihood of the line labels, then map document means to labels."""
    labels = np.asarray(labels, int)
    rate = (labels.sum() + 1) / (len(labels) + 2)
    if labels.min(initial=1) == labels.max(initial=0) or not len(labels):
        return LineModel(np.zeros(0), np.zeros((2, 2)), 0.0, float(np.log(rate / (1 - rate))))
    parts = [line_features(pa.array(texts[at:at + 500], pa.large_string())) for at in range(0, len(texts), 500)]
    x, length = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    lines = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))))
    y = np.repeat(labels, np.diff(lines))
    kept = np.zeros((2, 2))
    for label in (0, 1):
        kept[label, label] = (np.diff(lines)[labels == label] - 1).sum()
    theta = np.zeros(x.shape[1] + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        chance, pairs = forward_backward(x @ theta[:-4], lines, theta[-4:].reshape(2, 2))
        slope = np.append(x.T @ (chance - y), pairs - kept) / len(y) + ridge * theta
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        theta -= 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    moves = theta[-4:].reshape(2, 2)
    mean = _document_means(forward_backward(x @ theta[:-4], lines, moves)[0], length, lines)
    line = np.column_stack((mean, np.ones(len(mean))))
    a = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-line @ a))
        a += np.linalg.solve(line.T * (p * (1 - p)) @ line + 1e-2 * np.eye(2), line.T @ (labels - p) - 1e-2 * a)
    return LineModel(theta[:-4], moves, float(a[0]), float(a[1]))


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = 5_000, folds: int = 5, held_out: int = 0) -> LineModel:
    """Fit on at most `rows` labelled documents (about 20 MB of text) outside the held-out fold."""
    sample = labelled_sample(docs, labels, "quality", folds, held_out, rows).toArrow().sort_by("doc_id")
    return fit(sample[TEXT].to_pylist(), sample["_label"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """(doc_id, score) for every row."""
    return score_texts(docs.select("doc_id", F.col("text").alias(TEXT)), model.score, {"score": pa.float64()})
