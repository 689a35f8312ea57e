"""Language identification by a bidirectional gated recurrent network over bytes.

The text is read in short stretches, each forwards and backwards.  The two states at a byte
give the language chances at that position; a document's chances pool all its positions.
The network is trained here with numpy, by backpropagation through time, on stretches of
labelled documents with as many from each language.

Null texts and texts without a letter are `und` with score 0.  Without labelled documents
every text is `und`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from paysift.llm import hashing
from paysift.llm.documents import TEXT, labelled_sample, score_texts

STRETCH = 32
LANES = 4096


def _gate(x: np.ndarray) -> np.ndarray:
    """A piecewise linear sigmoid."""
    x *= 0.25
    x += 0.5
    return np.clip(x, 0, 1, out=x)


def _squash(x: np.ndarray) -> np.ndarray:
    """A cubic that rises from -1 at -1.5 to 1 at 1.5, in place of tanh; alters x to its clipped value."""
    np.clip(x, -1.5, 1.5, out=x)
    y = x * x
    y *= -4 / 27
    y += 1
    y *= x
    return y


def run_gru(inputs: np.ndarray, table: np.ndarray, own: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States after each step, (steps, hidden, lanes), for inputs of (steps, lanes) bytes.

    `keep` collects what training needs.
    """
    h = own.shape[1]
    states = np.zeros((len(inputs) + 1, h, inputs.shape[1]), np.float32)
    x = np.empty((3 * h, inputs.shape[1]), table.dtype)
    for t, symbols in enumerate(inputs.astype(np.intp)):
        x = np.take(table, symbols, axis=1, mode="clip", out=x if keep is None else None)
        u = own @ states[t]
        x[:2 * h] += u[:2 * h]
        gates = _gate(x[:2 * h])
        z, r = gates[:h], gates[h:]
        inner = r * u[2 * h:]
        inner += x[2 * h:]
        new = _squash(inner)
        np.subtract(states[t], new, out=states[t + 1])
        states[t + 1] *= z
        states[t + 1] += new
        if keep is not None:
            keep.append((z, r, new, inner, u[2 * h:]))
    return states[1:]


def gru_gradients(inputs, table, own, states, kept, slope):
    """Backpropagation through time: gradients of the input table and the recurrent weights."""
    d_in, d_own = np.zeros((table.shape[0], *inputs.shape)), np.zeros_like(own)
    carried = np.zeros_like(slope[0])
    for t in range(len(inputs) - 1, -1, -1):
        z, r, new, inner, u = kept[t]
        before = states[t - 1] if t else np.zeros_like(new)
        total = slope[t] + carried
        d_new = total * (1 - z) * (1 - inner * inner * (4 / 9))
        d_z = total * (before - new) * 0.25 * ((z > 0) & (z < 1))
        d_r = d_new * u * 0.25 * ((r > 0) & (r < 1))
        d_u = np.concatenate((d_z, d_r, d_new * r))
        d_in[:, t] = np.concatenate((d_z, d_r, d_new))
        d_own += d_u @ before.T
        carried = total * z + own.T @ d_u
    symbols = inputs.ravel()
    return np.stack([np.bincount(symbols, row.ravel(), table.shape[1]) for row in d_in]), d_own


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray]

    def chances(self, stretches: np.ndarray) -> np.ndarray:
        """Log chances, (languages, steps, lanes), at every position of (steps, lanes) bytes."""
        w = self.weights
        onward = run_gru(stretches, w["ahead_in"], w["ahead"])
        back = run_gru(stretches[::-1], w["back_in"], w["back"])[::-1]
        flat = lambda states: states.transpose(1, 0, 2).reshape(states.shape[1], -1)
        score = w["ahead_out"] @ flat(onward) + w["back_out"] @ flat(back) + w["bias"]
        score -= score.max(axis=0)
        score -= np.log(np.exp(score).sum(axis=0))
        return score.reshape(-1, *stretches.shape)

    def score(self, texts: pa.Array) -> list:
        """The likeliest language of each text and its pooled chance."""
        data, bounds = hashing.text_bytes(texts)
        pooled = np.zeros((len(texts), max(len(self.languages), 1)))
        size = np.diff(bounds)
        pieces = -(-size // STRETCH)
        doc = np.repeat(np.arange(len(texts)), pieces)
        begin = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH + bounds[:-1][doc]
        lower = np.append(hashing.LOWER[data].astype(np.uint8), np.zeros(STRETCH, np.uint8))
        for a in range(0, len(doc) if self.languages else 0, LANES):
            rows, steps = doc[a:a + LANES], np.arange(STRETCH)[:, None]
            place = begin[None, a:a + LANES] + steps
            inside = place < bounds[1:][rows]
            found = self.chances(np.where(inside, lower[place], 0)) * inside
            cut = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            pooled[rows[cut]] += np.add.reduceat(found.sum(axis=1), cut, axis=1).T
        mean = pooled / np.maximum(size, 1)[:, None]
        mean = np.exp(mean - mean.max(axis=1, keepdims=True))
        best = mean.argmax(axis=1)
        names = np.array(self.languages or ["und"], object)
        return [names[best], mean.max(axis=1) / mean.sum(axis=1)]


def fit(texts: list[str], languages: list[str], hidden: int = 6, steps: int = 500, lanes: int = 256,
        seed: int = 1) -> LanguageModel:
    """Train with Adam on random stretches, the same number from each language on average."""
    names = sorted(set(languages))
    raw = [np.append(hashing.LOWER[np.frombuffer(t.encode(), np.uint8)].astype(np.uint8), np.zeros(STRETCH, np.uint8)) for t in texts]
    of = [[i for i, x in enumerate(languages) if x == name and len(raw[i]) > STRETCH] for name in names]
    names, of = [n for n, x in zip(names, of) if x], [x for x in of if x]
    if not names:
        return LanguageModel([], {})
    rng = np.random.default_rng(seed)
    draw = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
    w = {"ahead_in": draw(3 * hidden, 256), "back_in": draw(3 * hidden, 256), "ahead": draw(3 * hidden, hidden),
         "back": draw(3 * hidden, hidden), "ahead_out": draw(len(names), hidden), "back_out": draw(len(names), hidden),
         "bias": np.zeros((len(names), 1), np.float32)}
    first, second = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}
    for step in range(1, steps + 1):
        label = rng.integers(len(names), size=lanes)
        rows = [raw[of[y][rng.integers(len(of[y]))]] for y in label]
        at = [rng.integers(max(1, len(r) - 2 * STRETCH + 1)) for r in rows]
        x = np.stack([r[a:a + STRETCH] for r, a in zip(rows, at)], axis=1)
        kept_on, kept_back = [], []
        onward, back = run_gru(x, w["ahead_in"], w["ahead"], kept_on), run_gru(x[::-1], w["back_in"], w["back"], kept_back)
        score = w["ahead_out"] @ onward + w["back_out"] @ back[::-1] + w["bias"]
        score = np.exp(score - score.max(axis=1, keepdims=True))
        error = score / score.sum(axis=1, keepdims=True)
        error[:, label, np.arange(lanes)] -= 1
        error = (error * (x > 0)[:, None, :] / x.size).astype(np.float32)
        g = {"bias": error.sum(axis=(0, 2))[:, None], "ahead_out": (error @ onward.transpose(0, 2, 1)).sum(axis=0),
             "back_out": (error @ back[::-1].transpose(0, 2, 1)).sum(axis=0)}
        g["ahead_in"], g["ahead"] = gru_gradients(x, w["ahead_in"], w["ahead"], onward, kept_on, w["ahead_out"].T @ error)
        g["back_in"], g["back"] = gru_gradients(x[::-1], w["back_in"], w["back"], back, kept_back, w["back_out"].T @ error[::-1])
        for k in w:
            first[k] = 0.9 * first[k] + 0.1 * g[k].astype(np.float32)
            second[k] = 0.99 * second[k] + 0.01 * g[k].astype(np.float32) ** 2
            w[k] -= 0.02 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
    return LanguageModel(names, w)


def train_language(docs: DataFrame, rows: int = 3_000, folds: int = 4, held_out: int = 2) -> LanguageModel:
    """Fit on at most `rows` documents with a known language outside the held-out fold, dealt evenly over the languages."""
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", folds, held_out, rows, even=True).toArrow().sort_by("doc_id")
    return fit(sample[TEXT].to_pylist(), sample["_label"].to_pylist())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) for every row."""
    text = F.coalesce("text", F.lit(""))
    named = score_texts(docs.select("doc_id", text.rlike(r"\p{L}").alias("_letters"), text.alias(TEXT)), model.score,
                        {"lang_pred": pa.string(), "score": pa.float64()})
    return named.select("doc_id", F.when(F.col("_letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("_letters") & (F.col("lang_pred") != "und"), F.col("score")).otherwise(0.0).alias("score"))
