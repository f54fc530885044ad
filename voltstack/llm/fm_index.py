"""FM-index of word sequences and the longest repeats that backward search finds in them."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Ranks in a sequence of small integers, held as one bit vector for each binary digit."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.bits, self.ones, self.zeros = [], [], []
        for digit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            bit = (values >> digit & 1).astype(np.uint8)
            words = np.packbits(bit, bitorder="little")
            words = np.pad(words, (0, 8 + -len(words) % 8)).view(np.uint64)
            self.bits.append(words)
            self.ones.append(np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]))
            self.zeros.append(len(values) - int(bit.sum()))
            values = np.concatenate([values[bit == 0], values[bit == 1]])
        self.starts: dict[int, int] = {}

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` occurs before the position beside it in ``ends``."""
        starts = np.zeros_like(ends)
        for level, (words, ones, zeros) in enumerate(zip(self.bits, self.ones, self.zeros, strict=True)):
            one = symbols >> (len(self.bits) - 1 - level) & 1 == 1

            def moved(places: np.ndarray) -> np.ndarray:
                word = places >> 6
                below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
                before = ones[word] + np.bitwise_count(words[word] & below)
                return np.where(one, zeros + before, places - before)

            starts, ends = moved(starts), moved(ends)
        return ends - starts


def _suffix_order(values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The suffixes in order, and the ranks of their first 1, 2, 4, ... values. Some value must tell any two suffixes apart."""
    n = len(values)
    ranks = [np.unique(values, return_inverse=True)[1]]
    while True:
        now, size = ranks[-1], 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[: n - size] = now[size:] + 1
        pairs = now * (n + 1) + after
        order = np.argsort(pairs)
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[0], np.diff(pairs[order]) != 0]))
        ranks.append(new)
        if new[order[-1]] == n - 1:
            return order, ranks


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """For each place the nearest one to the left (-1) or right (1) with a smaller value; both ends are smallest."""
    near = np.clip(np.arange(len(values)) + step, 0, len(values) - 1)
    todo = np.arange(1, len(values) - 1)
    while len(todo := todo[values[near[todo]] >= values[todo]]):
        near[todo] = near[near[todo]]
    return near


class RepeatIndex:
    """Index over word sequences given as arrays of positive integers."""

    def __init__(self, sequences: list[np.ndarray]):
        self.lengths = np.array([len(s) for s in sequences], np.int64)
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.text = np.zeros(self.ends[-1] + 1, np.int64)
        self.text[np.repeat(np.arange(len(sequences)), self.lengths) + np.arange(self.lengths.sum())] = np.concatenate(sequences)
        # Every sequence ends in a value of its own, so no repeat reaches from one into the next.
        apart = self.text + len(sequences)
        apart[self.ends] = np.arange(len(sequences))
        order, ranks = _suffix_order(apart)
        n = len(order)
        symbols = int(self.text.max()) + 1
        self.before = WaveletMatrix(self.text[order - 1], symbols)
        self.first = np.searchsorted(self.text[order], np.arange(symbols))
        common = np.zeros(n - 1, np.int64)
        for level in reversed(range(len(ranks) - 1)):
            a, b = order[:-1] + common, order[1:] + common
            inside = np.maximum(a, b) < n
            same = inside & (ranks[level][np.minimum(a, n - 1)] == ranks[level][np.minimum(b, n - 1)])
            common += same.astype(np.int64) << level
        # shared[i]: how many words the suffixes at i - 1 and i have in common.
        self.shared = np.concatenate([[-1], common, [-1]])
        self.left, self.right = (_nearest_smaller(self.shared, step) for step in (-1, 1))

    def repeats(self, chosen: np.ndarray) -> list[np.ndarray]:
        """For each word of the ``chosen`` sequences: how many words from there on occur elsewhere in the index.

        Sequences are read backwards, all at once. The words read last form an interval of suffixes that start
        with them. A word that would leave fewer than two suffixes shortens the match at its end until it fits.
        """
        found = [np.zeros(size, np.int64) for size in self.lengths[chosen]]
        flat = np.concatenate(found)
        starts = np.cumsum(self.lengths[chosen]) - self.lengths[chosen]
        n = len(self.text)
        low, high, size = np.zeros(len(chosen), np.int64), np.full(len(chosen), n), np.zeros(len(chosen), np.int64)
        at = self.lengths[chosen].copy()
        active = np.flatnonzero(at > 0)
        while len(active):
            word = self.text[self.ends[chosen[active]] - self.lengths[chosen[active]] + at[active] - 1]
            both = self.before.rank(np.tile(word, 2), np.concatenate([low[active], high[active]]))
            new_low, new_high = self.first[word] + both[: len(active)], self.first[word] + both[len(active) :]
            fits = new_high - new_low > 1
            moved = active[fits]
            low[moved], high[moved] = new_low[fits], new_high[fits]
            size[moved] += 1
            # A word that occurs only once: no repeat starts here.
            done = fits | (size[active] == 0)
            at[active[done]] -= 1
            flat[starts[active[done]] + at[active[done]]] = size[active[done]]
            short = active[~done]
            edge = np.where(self.shared[low[short]] >= self.shared[high[short]], low[short], high[short])
            size[short] = np.maximum(self.shared[edge], 0)
            low[short], high[short] = self.left[edge], self.right[edge]
            active = active[at[active] > 0]
        return np.split(flat, starts[1:])
