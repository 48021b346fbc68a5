"""Words of a text as 64-bit fingerprints, and fingerprints of word windows.

A word is a maximal run of letters, digits and underscores in the lower-cased
text, so case and punctuation don't matter to what compares words.  In scripts
that put no spaces between words, each character is one.
"""

from __future__ import annotations

import ctypes
import re

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD = re.compile(r"\w+")
# Thai to Myanmar, Khmer, kana, and Chinese characters.
SPACELESS = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")
BASE = np.uint64(0x9E3779B97F4A7C15)
REMEMBERED_WORDS = 150_000


def task_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches of a task.  Afterwards its free memory goes back to the system, as workers wait for further tasks."""
    yield from batches
    _fingerprints.clear()
    pa.default_memory_pool().release_unused()
    # Python and NumPy take memory from the C library, which keeps it unless told otherwise; not every system can be.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into slices whose texts have about ``most_bytes`` bytes together, or one text if it is longer."""
    if batch.num_rows:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        cuts = np.flatnonzero(np.diff(total // most_bytes, prepend=0, append=-1))
        cuts = np.unique([0, *cuts, batch.num_rows])
        for first, stop in zip(cuts, cuts[1:]):
            yield batch.slice(int(first), int(stop - first))


class _Fingerprints(dict):
    """Word to its 8-byte fingerprint, filled on first use and emptied when it grows too large."""

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_digest(word.encode("utf-8", "surrogatepass"))
        return value


_fingerprints = _Fingerprints()


def mixed(x: np.ndarray) -> np.ndarray:
    """``x`` (unsigned 64 bits) with every input bit spread over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_fingerprints(text: str | None) -> np.ndarray:
    """One unsigned 64-bit fingerprint per word of ``text``; empty for null."""
    text = (text or "").lower()
    if not text.isascii() and SPACELESS.search(text):
        text = SPACELESS.sub(r" \g<0> ", text)
    words = WORD.findall(text)
    return np.frombuffer(b"".join(map(_fingerprints.__getitem__, words)), "<u8")


def window_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin fingerprint of every window of ``size`` words, in order."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * BASE + words[i : i + n]
    return mixed(out)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct windows of ``size`` words; a shorter text is one shingle, one without words none."""
    words = word_fingerprints(text)
    return np.unique(window_fingerprints(words, min(size, max(len(words), 1))))
