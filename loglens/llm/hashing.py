"""Vectorised hashing of the words and bytes of many texts at once.

Digests depend only on content, so every task of a cluster gives equal content the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, whose arrays fit a core's cache. A task's
#: memory is bounded by the slice or by the longest single text.
SLICE_BYTES = 1 << 18

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * _B
    x ^= x >> np.uint64(27)
    x *= _C
    x ^= x >> np.uint64(31)
    return x


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _A)


def join_ids(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The identifier of two neighbouring pieces, from the identifiers of both."""
    x = left * _A
    x += right
    x ^= x >> np.uint64(32)
    x *= _B
    x ^= x >> np.uint64(29)
    return x


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive row ranges of a batch with their texts as UTF-8 (null: empty), about ``size`` bytes each."""
    column = batch.column(text).cast(pa.large_binary())
    start, held, texts = 0, 0, []
    for i, value in enumerate(column):
        texts.append(value.as_py() or b"")
        held += len(texts[-1])
        if held >= size:
            yield batch.slice(start, i + 1 - start), texts
            start, held, texts = i + 1, 0, []
    if texts:
        yield batch.slice(start), texts


_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def letters(text: bytes) -> bytes:
    """The text in lower case (A-Z), with a space for each ASCII character but letters and digits."""
    return text.lower().translate(_LETTERS)


class Words:
    """The words ``[^\\x20\\x09-\\x0D]+`` of several texts, hashed.

    ``ids`` has one 64-bit digest per word, over all texts in order; text ``i`` owns the words
    from ``first[i]`` up to ``first[i + 1]``. ``start`` and ``end`` are byte offsets in ``data``,
    the texts joined by line feeds.
    """

    def __init__(self, texts: list[bytes]):
        self.data = b"\n".join([*texts, b""])
        raw = np.frombuffer(self.data, np.uint8)
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
        self.start, self.end = edges[0::2], edges[1::2]
        lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
        self.text_start = np.concatenate([[0], np.cumsum(lengths)])
        self.first = np.searchsorted(self.start, self.text_start)
        self.ids = np.empty(len(self.start), np.uint64)
        # A word's digest sums a random value per byte, times a random odd factor per place.
        place = mix(np.arange(int((self.end - self.start).max(initial=0)) + 1, dtype=np.uint64) + _A) | np.uint64(1)
        for a in range(0, len(self.start), 1 << 14):
            start, end = self.start[a : a + (1 << 14)], self.end[a : a + (1 << 14)]
            part = raw[start[0] : end[-1]]
            at = np.arange(len(part)) - np.repeat(start - start[0], np.diff(np.append(start, end[-1])))
            # Places after a word's end, the spaces, fall outside the sums; they may exceed the factors.
            values = _BYTES[part] * place.take(at, mode="clip")
            edges = np.stack([start, end], 1).ravel()[:-1] - start[0]
            self.ids[a : a + (1 << 14)] = mix(np.add.reduceat(values, edges)[0::2] ^ (end - start).astype(np.uint64))


def code_points(data: np.ndarray) -> np.ndarray:
    """Marks the bytes that begin a UTF-8 character."""
    return (data & 0xC0) != 0x80


def refine(ids: np.ndarray, covered: int, width: int) -> np.ndarray:
    """Identifiers of all windows of ``width`` units, from those of ``covered`` units (a power of two less).

    A window of twice the length is told by the pair of identifiers at its start and at the later
    offset where its second half begins, so every doubling reuses the one before.
    """
    while covered < width and len(ids) > covered:
        ids = join_ids(ids[:-covered], ids[covered:])
        covered *= 2
    return ids


def window_ids(ids: np.ndarray, covered: int, width: int, at: np.ndarray) -> np.ndarray:
    """Identifiers of the windows of ``width`` units that start at ``at``, from those of ``covered`` units."""
    if width == covered:
        return ids[at]
    half = covered
    while half * 2 < width:
        half *= 2
    return join_ids(window_ids(ids, covered, half, at), window_ids(ids, covered, half, at + (width - half)))


def least_positions(values: np.ndarray, span: int) -> np.ndarray:
    """For every start, the position of the least of the next ``span`` values (the leftmost, if equal)."""
    bits = np.uint64(max(1, len(values)).bit_length())
    least = ((values >> bits) << bits) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done < span:
        step = min(done, span - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
