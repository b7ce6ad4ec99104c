"""The words of many texts at once, as numpy arrays over one Arrow buffer.

A word is a run of bytes other than the six ASCII white-space characters, so texts stay UTF-8
throughout. Hashes are 64 bits wide and depend on a word's bytes alone, never on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are worked through in slices of about this many bytes, which bounds the arrays.
SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWERED_VALUES = _BYTE_VALUES.copy()
_LOWERED_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_PLACES = np.random.Generator(np.random.PCG64(21)).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    steps = np.full(size, _BASE, np.uint64)
    back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    steps[0] = back[0] = 1
    return np.multiply.accumulate(steps), np.multiply.accumulate(back)


@dataclass
class Words:
    """Words of consecutive texts: text ``t`` has words ``first[t]`` to ``first[t + 1] - 1``."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # first word of each text, and the number of words at the end
    _sums: dict[bool, np.ndarray] = field(default_factory=dict, repr=False)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = True) -> np.ndarray:
        """One 64-bit hash for each word, with A-Z read as a-z if ``lower``."""
        return self.hashes_of(self.starts, self.ends, lower)

    def hashes_of(self, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
        """The same for any pieces of the texts, from running sums that are kept."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        if len(self.data) > 2 * SLICE_BYTES and len(starts) > 1:
            return self._hashes_by_part(starts, ends, lower)
        up, down = _powers(1 << max(20, int(len(self.data)).bit_length()))
        if lower not in self._sums:
            values = (_LOWERED_VALUES if lower else _BYTE_VALUES)[self.data]
            self._sums[lower] = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(values * up[: len(values)], out=self._sums[lower][1:])
        sums = self._sums[lower]
        return mix((sums[ends] - sums[starts]) * down[starts])

    def _hashes_by_part(self, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
        """The same for long texts, part by part, so that the running sums stay short."""
        out = np.empty(len(starts), np.uint64)
        part = starts // SLICE_BYTES
        order = np.argsort(part, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            begin = starts[own].min()
            piece = Words(self.data[begin : ends[own].max()], starts[own] - begin, ends[own] - begin, self.first[:1])
            if len(piece.data) > 2 * SLICE_BYTES:  # a very long word: one at a time
                out[own] = [Words(self.data[a:b], np.array([0]), np.array([b - a]), self.first[:1]).hashes(lower)[0]
                            for a, b in zip(starts[own], ends[own], strict=True)]
            else:
                out[own] = piece.hashes(lower)
        return out


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while begin < len(sizes):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, between: np.ndarray = SPACES) -> Words:
    """The words of an Arrow array of strings; a null text has none. ``between`` tells for each byte
    value whether it separates words."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.zeros(0, np.uint8)
    return split_bytes(data, offsets - offsets[0], between)


def split_bytes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = SPACES) -> Words:
    """The words of texts that lie end to end in ``data``, cut at ``offsets``."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (edge | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (edge | ~inside[1:]))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``k`` words, and the first one of each text.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    counts, n = np.diff(first), len(hashes)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out += padded[j : j + n] * _PLACES[j]
    keep = np.ones(n, bool)
    for j in range(1, k):
        keep[first[1:][counts >= j] - j] = False
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        at = first[short]
        out[at] = sum(np.where(counts[short] > j, padded[at + j] * _PLACES[j], np.uint64(0)) for j in range(k))
        keep[at] = True
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    return mix(out[keep]), np.concatenate([[0], np.cumsum(sizes)])


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces of ``data`` that begin at ``starts``, end to end; past its end, its last byte."""
    before = np.cumsum(lengths) - lengths
    at = np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
    return data[np.minimum(at, len(data) - 1)] if len(at) else np.zeros(0, np.uint8)


def join_words(words: Words, keep: np.ndarray | None = None) -> Words:
    """The words, or those to ``keep``, with one space between the words of a text."""
    keep = np.ones(len(words), bool) if keep is None else keep
    kept = np.concatenate([[0], np.cumsum(keep)])
    first, sizes = kept[words.first], (words.ends - words.starts)[keep]
    spaced = np.ones(len(sizes), np.int64)
    spaced[first[1:][np.diff(first) > 0] - 1] = 0
    ends = np.cumsum(sizes + spaced) - spaced
    data = gather(words.data, words.starts[keep], sizes + spaced)
    data[ends[spaced > 0]] = 0x20
    return Words(data, ends - sizes, ends, first)


def texts_of(words: Words) -> pa.Array:
    """The texts of joined words as an Arrow array of strings."""
    ends = np.concatenate([[0], words.ends])[words.first]
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(words.data)).cast(pa.string())
