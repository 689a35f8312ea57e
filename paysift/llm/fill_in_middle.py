"""Fill-in-the-middle samples: documents cut in three and reordered, so that a model learns to infill.

Cuts fall between units: a run of letters A-Z or a-z, or any other single character.  To find
the n-th unit without walking every text, a rolling hash splits the texts into chunks whose
borders depend on nearby bytes only.  Passages that documents share thus fall into the same
chunks.  A cache keeps what matters of each chunk: its units, its characters, and whether it
begins or ends inside a run of letters.  Adding up these counts leads to the chunk that
holds a cut, and only that chunk is searched.  The cache compares whole chunks, never
hashes alone, and starts anew when it is full, which costs time but changes no result.

Documents are `plain` if the text is empty, already holds one of the markers, or is drawn to
stay so.  Draws depend on the id alone: repeated ids draw alike, and documents without an id
draw as one.  A null text counts as empty.  Other columns are left out.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from paysift.llm import hashing

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
WINDOW, USUAL_CHUNK, LONGEST_CHUNK, CACHE_BYTES = 16, 1024, 16384, 64 << 20
OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_FIRST_BYTE = np.ones(256, bool)
_FIRST_BYTE[0x80:0xC0] = False


def unit_starts(chunk: bytes) -> np.ndarray:
    """Which bytes begin a unit, as if a new text began here."""
    c = np.frombuffer(chunk, np.uint8)
    letter = _LETTER[c]
    starts = _FIRST_BYTE[c] & ~letter
    starts[1:] |= letter[1:] & ~letter[:-1]
    if len(c):
        starts[0] |= letter[0]
    return starts


class ChunkCache:
    """What is known of each chunk: (units, characters, begins in a letter, ends in a letter)."""

    def __init__(self, most_bytes: int = CACHE_BYTES):
        self.known, self.held, self.most = {}, 0, most_bytes

    def summary(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            c = np.frombuffer(chunk, np.uint8)
            found = (int(unit_starts(chunk).sum()), int(_FIRST_BYTE[c].sum()), bool(_LETTER[c[0]]), bool(_LETTER[c[-1]]))
            self.held += len(chunk)
            if self.held > self.most:
                self.known, self.held = {}, len(chunk)
            self.known[chunk] = found
        return found


def chunk_borders(data: np.ndarray) -> np.ndarray:
    """Places where the rolling hash of the bytes just before ends a chunk; long stretches are cut too."""
    found = []
    for at in range(0, len(data), hashing.PIECE):
        first = max(0, at - WINDOW)
        piece = data[first:at + hashing.PIECE].astype(np.uint64) + np.uint64(1)
        power, inverse = hashing.powers(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * power[:-1], out=total[1:])
        rolling = hashing.mix((total[WINDOW:] - total[:-WINDOW]) * inverse[:len(total) - WINDOW]) if len(piece) >= WINDOW else total[:0]
        found.append(np.flatnonzero(rolling % np.uint64(USUAL_CHUNK) == 0) + WINDOW + first)
    borders = np.unique(np.concatenate([[0], *found, [len(data)]])).astype(np.int64)
    gaps = np.diff(borders)
    extra = [np.arange(borders[i] + LONGEST_CHUNK, borders[i + 1], LONGEST_CHUNK) for i in np.flatnonzero(gaps > LONGEST_CHUNK)]
    return np.unique(np.concatenate([borders, *extra])).astype(np.int64)


class UnitIndex:
    """Units and characters of one text, by chunk."""

    def __init__(self, text: bytes, cache: ChunkCache):
        self.text, self.borders = text, chunk_borders(np.frombuffer(text, np.uint8))
        facts = [cache.summary(text[a:b]) for a, b in zip(self.borders[:-1], self.borders[1:])]
        units, chars, opens, closes = (np.array(x) for x in zip(*facts))
        self.joined = np.concatenate(([False], closes[:-1] & opens[1:]))
        self.units = np.concatenate(([0], np.cumsum(units - self.joined)))
        self.chars = np.concatenate(([0], np.cumsum(chars)))

    def cut(self, n: int) -> tuple[int, int]:
        """Byte and character place right after the first n units."""
        if n >= self.units[-1]:
            return len(self.text), int(self.chars[-1])
        i = int(np.searchsorted(self.units, n, "right")) - 1
        chunk = self.text[self.borders[i]:self.borders[i + 1]]
        starts = unit_starts(chunk)
        starts[0] &= not self.joined[i]
        place = int(np.flatnonzero(starts)[n - self.units[i]])
        return int(self.borders[i]) + place, int(self.chars[i] + _FIRST_BYTE[np.frombuffer(chunk[:place], np.uint8)].sum())


def _arranged(doc_id, text: bytes, cache: ChunkCache, seed: str, plain_percent: int, suffix_first_percent: int):
    index = UnitIndex(text, cache) if text else None
    n = int(index.units[-1]) if text else 0
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or h[2] % 100 >= 100 - plain_percent or any(m in text for m in marks):
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    (a, a_chars), (b, b_chars) = index.cut(low), index.cut(high)
    before, after = [marks[0], text[:a]], [marks[1], text[b:]]
    form, parts = ("spm", after + before) if h[3] % 100 < suffix_first_percent else ("psm", before + after)
    return n, form, a_chars, b_chars - a_chars, b"".join([*parts, marks[2], text[a:b]])


def fill_in_middle(docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: units, form, lengths of prefix and middle, and the text to train on."""
    def run(batches):
        cache = ChunkCache()
        for batch in hashing.record_pieces(batches):
            data, at = hashing.text_bytes(batch.column(1))
            ids = batch.column(0).to_pylist()
            rows = [_arranged(i, data[a:b].tobytes(), cache, seed, plain_percent, suffix_first_percent)
                    for i, a, b in zip(ids, at[:-1], at[1:])]
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
            output = pa.array(columns[4], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)], output],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, OUTPUT)


def restored(output: str = "output", form: str = "form") -> Column:
    """The document's own text, rebuilt from a sample and its form."""
    out = F.col(output)
    middle = F.split_part(out, F.lit(MIDDLE), F.lit(2))
    outer = F.substr(F.split_part(out, F.lit(MIDDLE), F.lit(1)), F.lit(len(PREFIX) + 1))
    psm = F.concat(F.split_part(outer, F.lit(SUFFIX), F.lit(1)), middle, F.split_part(outer, F.lit(SUFFIX), F.lit(2)))
    spm = F.concat(F.split_part(outer, F.lit(PREFIX), F.lit(2)), middle, F.split_part(outer, F.lit(PREFIX), F.lit(1)))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(out)
