"""Canonical Huffman codes of limited length over token ids, coded and decoded with array operations."""

from __future__ import annotations

import numpy as np


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """The length of each symbol's code that makes the whole text shortest with no code over ``max_bits``.

    ``counts`` are positive.  Package-merge: the cheapest items of each round
    are paired and offered to the next; a symbol's length is the number of
    rounds in which it is among the items taken.
    """
    n = len(counts)
    if n > 1 << max_bits:
        raise ValueError(f"{n} symbols need codes of more than {max_bits} bits")
    if n == 1:
        return np.ones(1, np.uint8)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.float64)
    packages = np.empty(0)
    rounds = []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        by_weight = np.argsort(merged, kind="stable")
        rounds.append(by_weight < n)
        merged = merged[by_weight]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, taken = np.zeros(n, np.uint8), 2 * (n - 1)
    for is_symbol in reversed(rounds):
        symbols = int(is_symbol[:taken].sum())
        lengths[:symbols] += 1
        taken = 2 * (taken - symbols)
    out = np.empty(n, np.uint8)
    out[order] = lengths
    return out


class Codebook:
    """Canonical codes: sorted by length, then symbol, they count upwards, so lengths alone define them."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        symbols, lengths = symbols[order].astype(np.uint32), lengths[order].astype(np.int64)
        self.bits = int(lengths[-1])
        spans = 1 << (self.bits - lengths)
        starts = np.cumsum(spans) - spans
        size = int(symbols.max()) + 1
        # Codes stand at the top of 64 bits, so one shift brings them to their place.
        self.code, self.length = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self.code[symbols] = starts.astype(np.uint64) << np.uint64(64 - self.bits)
        self.length[symbols] = lengths
        # Every value of the next `bits` bits leads to the symbol that it begins with.
        room = (1 << self.bits) - int(spans.sum())
        # The entry has the symbol above its code's length, in the lowest 8 bits.
        self.entry_at = np.concatenate([np.repeat(symbols.astype(np.int64) << 8 | lengths, spans), np.ones(room, np.int64)])

    def encode(self, ids: np.ndarray, every: int) -> tuple[bytes, np.ndarray]:
        """The coded ``ids``, first bit highest, and the bit offset of each ``every``-th id."""
        if not len(ids):
            return b"", np.empty(0, np.uint64)
        lengths, codes = self.length[ids], self.code[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word, bit = (starts >> np.uint64(6)).view(np.int64), starts & np.uint64(63)
        words = np.zeros(int(ends[-1]) // 64 + 2, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(codes >> bit, first)
        over = np.flatnonzero(bit + lengths > 64)
        words[word[over] + 1] |= codes[over] << (np.uint64(64) - bit[over])
        return words.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::every]

    def decode(self, payload: bytes, offsets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The ids of runs that begin at bit ``offsets`` of ``payload`` and have ``counts`` ids each, in order.

        All runs advance together, one id a step, by a table of the next bits.
        """
        raw = np.frombuffer(payload + bytes(4), np.uint8).astype(np.uint32)
        ahead = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        out = np.empty(int(counts.sum()), np.uint32)
        place = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        at, place, left = offsets[order].astype(np.int64), place[order], -counts[order]
        for step in range(-int(left[0]) if len(left) else 0):
            live = int(np.searchsorted(left, -step, side="left"))
            now = at[:live]
            seen = (ahead[now >> 3] << (now & 7).astype(np.uint32)) >> np.uint32(32 - self.bits)
            entry = self.entry_at[seen]
            out[place[:live] + step] = entry >> 8
            now += entry & 255
        return out
