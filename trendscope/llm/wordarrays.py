"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form feed and
carriage return. Those separators are ASCII, so words of bytes are words of characters.
Hashes have 64 bits and do not depend on the machine or the process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about this many bytes, which bounds the memory of a task.
BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finalizer)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(max(count, 1), np.uint64)
    done = 1
    while done < len(out):
        step = np.uint64(pow(base, done, 1 << 64))
        more = out[: min(done, len(out) - done)] * step
        out[done : done + len(more)] = more
        done += len(more)
    return out


class TextBlock:
    """Some consecutive texts: their bytes and where texts and words begin and end."""

    def __init__(self, data: np.ndarray, text_at: np.ndarray) -> None:
        self.data = data
        self.text_at = text_at
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = ~SEPARATOR[data]
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        # Two texts that touch are still two words.
        filled = text_at[:-1][text_at[:-1] < text_at[1:]]
        begins[filled] |= inside[1:-1][filled]
        last = text_at[1:][text_at[:-1] < text_at[1:]] - 1
        ends[last] |= inside[1:-1][last]
        self.word_start = np.flatnonzero(begins)
        self.word_end = np.flatnonzero(ends) + 1
        #: Index of the first word of each text, and the number of words at the end.
        self.first_word = np.searchsorted(self.word_start, text_at)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.text_at[1:]] - total[self.text_at[:-1]]

    def hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of the byte ranges [start, end)."""
        powers, inverse = self._power_tables()
        values = BYTE_VALUES[LOWER[self.data] if lower else self.data]
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values * powers[: len(self.data)], out=total[1:])
        return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))

    def _power_tables(self) -> tuple[np.ndarray, np.ndarray]:
        size = len(self.data) + 1
        tables = getattr(TextBlock, "_tables", None)
        if tables is None or len(tables[0]) < size:
            size = max(size, BLOCK_BYTES + 1)
            tables = (_powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size))
            TextBlock._tables = tables
        return tables


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Blocks of texts in order. A null text counts as the empty text."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield TextBlock(raw[at[first] : at[last]], at[first : last + 1] - at[first])
        first = last


def windows(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words within one text, and per text where they begin.

    `first` is the `first_word` array of the block. A text with fewer words has none.
    """
    count = np.maximum(np.diff(first) - width + 1, 0)
    at = np.concatenate([[0], np.cumsum(count)])
    if not at[-1]:
        return np.zeros(0, np.uint64), at
    size = len(values) - width + 1
    total = np.zeros(size, np.uint64)
    for k in range(width):
        total += values[k : k + size] * np.uint64(pow(BASE, k + 1, 1 << 64))
    keep = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], count)
    return mix(total[keep]), at
