"""Words and bytes of whole Arrow batches of texts as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_set(members: bytes) -> np.ndarray:
    """A table of all bytes that is true for ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


SPACES = byte_set(b"\t\n\v\f\r ")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = 2 << 20, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``most`` bytes of ``text`` and ``rows`` rows; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(batch[text]).fill_null(0).to_numpy(), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        upto = min(upto, at + rows) if rows else upto
        yield batch.slice(at, upto - at)
        at = upto


def span_bytes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans in a row, and where each span begins and the last ends."""
    offsets = np.concatenate([[0], np.cumsum(last - first)])
    return data[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], last - first)], offsets


def span_array(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.Array:
    """The spans as an Arrow array of byte strings."""
    found, offsets = span_bytes(data, first, last)
    return pa.Array.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(found))]
    )


def word_spans(
    data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word between ASCII white space or other ``spaces``, and each text's number of words."""
    inside = np.concatenate([[False], ~spaces[data], [False]])
    cut = np.zeros(len(data) + 1, bool)  # a text's first word starts anew after the text before
    cut[offsets] = True
    first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    last = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    return first, last, np.diff(np.searchsorted(first, offsets))


class SpanHashes:
    """A 64-bit hash of any span of some bytes.

    A span's hash is the difference of two running
    sums of byte * base^position, divided by the base's power at its start, so it
    doesn't depend on where the span is.
    """

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers(_INVERSE, len(data) + 1)

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((self.sums[last] - self.sums[first]) * self.inverse[first] + (last - first).astype(np.uint64))


def span_hashes(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, the same wherever the span is."""
    return SpanHashes(data).of(first, last)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and how many words each text has."""
    data, offsets = text_bytes(texts)
    first, last, counts = word_spans(data, offsets)
    return span_hashes(data, first, last), counts


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base))
