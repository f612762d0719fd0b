"""Words of whole texts as 64-bit numbers, straight from Arrow's text buffers.

A word is a run of bytes that a table marks as word bytes. Its number depends
on its bytes alone (A-Z count as a-z), so equal words have equal numbers in
every task; two different words share one with a chance of about 2**-64.
No Python object is made per word, and buffers are worked through in slices of
about a megabyte, so memory stays level for texts of any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits (a one-to-one mapping)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_codes(separators: bytes) -> np.ndarray:
    """A 64-bit code per byte: 0 for separators, the same for both cases of a letter."""
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
    codes = mix((folded + np.uint64(1)) * np.uint64(_BASE)) | np.uint64(1)
    codes[list(separators)] = 0
    return codes


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins (and the last ends); NULL is empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def portions(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows with about ``size`` bytes of text, so that arrays made from them stay small."""
    _, offsets = text_buffer(batch.column(column))
    row = 0
    while row < len(batch):
        then = max(int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1, row + 1)
        yield batch.slice(row, then - row)
        row = then


def _power_tables(size: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return [np.multiply.accumulate(np.full(size, base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))]


def _slices(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
    """Consecutive ranges of about SLICE bytes that cut no word."""
    begin, last = 0, len(data)
    while begin < last:
        end = min(begin + SLICE, last)
        if end < last:
            gaps = np.flatnonzero(~inside[data[begin:end]])
            if len(gaps):
                end = begin + int(gaps[-1]) + 1
            else:
                end = int(offsets[np.searchsorted(offsets, end)])
        yield begin, end
        begin = end


def find_words(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's number, first byte and end, and where each text's words begin among them."""
    inside = codes != 0
    numbers, firsts, ends = [], [], []
    power, inverse = _power_tables(min(SLICE, len(data)))
    for begin, end in _slices(data, offsets, inside):
        part = data[begin:end]
        word = inside[part]
        cuts = offsets[np.searchsorted(offsets, begin, "right"):np.searchsorted(offsets, end)] - begin
        first = word.copy()
        first[1:] &= ~word[:-1]
        first[cuts] = word[cuts]
        stop = word.copy()
        stop[:-1] &= ~word[1:]
        stop[cuts - 1] = word[cuts - 1]
        at = np.flatnonzero(first)
        if len(at):
            if len(power) < len(part):
                power, inverse = _power_tables(len(part))
            sums = np.add.reduceat(codes[part] * power[:len(part)], at)
            numbers.append(mix(sums * inverse[at]))
            firsts.append(at + begin)
            ends.append(np.flatnonzero(stop) + begin + 1)
    if not numbers:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty, empty, np.zeros(len(offsets), np.int64)
    starts = np.concatenate(firsts)
    return np.concatenate(numbers), starts, np.concatenate(ends), np.searchsorted(starts, offsets)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ragged rows of the given sizes: each element's row, and its place in that row."""
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def list_array(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """An Arrow list per row from flat values and the rows' bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)
