"""Passages of evaluation benchmarks inside training documents, found with an FM-index.

Every few megabytes of documents are a shard with an index of its own: the words
become a sequence of symbols, its suffixes are sorted by prefix doubling, and
the last column of the sorted rotations is kept in a wavelet tree that counts a
symbol's occurrences up to any place. All benchmark windows are searched at
once, backwards, one word a step; sampled suffix positions then tell where they
occur. Words that no benchmark uses can't be part of a window, so only runs of
known words as long as the shortest window are indexed.

Benchmarks are read in blocks of ``BLOCK_CHARS`` characters. One block's pass over the
documents ends before the next begins, so tasks and the driver hold one or two blocks
at a time whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.scratch import stored
from ledgerlake.llm.words import find_words, list_array, portions, spread, text_buffer, word_codes

#: Words are runs of ASCII letters, digits and anything beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
BLOCK_CHARS = 32_000_000
SAMPLED = 8

SPANS = "array<struct<start:int,end:int>>"


class Windows:
    """The distinct windows of some benchmark items, and which items have them."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        words, _, _, bounds = find_words(*text_buffer(pa.array([t for _, t in items], pa.string())),
                                         word_codes(SEPARATORS))
        counts = np.diff(bounds)
        self.vocabulary, symbols = np.unique(words, return_inverse=True)
        rows, place = spread(np.where(counts > 0, np.maximum(counts - width + 1, 1), 0))
        length = np.minimum(counts[rows], width)
        at = bounds[:-1][rows] + place
        padded = np.concatenate([symbols + 1, np.zeros(width, np.int64)])
        table = np.where(np.arange(width) < length[:, None], padded[at[:, None] + np.arange(width)], 0)
        self.symbols, window = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.symbols > 0).sum(1)
        owners = np.unique(np.stack([window.reshape(-1), rows], 1), axis=0)
        self.names = [None if name is None else str(name) for name, _ in items]
        self.owner = owners[:, 1]
        self.owner_bounds = np.searchsorted(owners[:, 0], np.arange(len(self.symbols) + 1))


def suffix_order(ranks: np.ndarray) -> np.ndarray:
    """The order of all suffixes of a sequence of ranks, by prefix doubling."""
    size, step = len(ranks), 1
    while True:
        later = np.zeros(size, np.int64)
        later[:-step] = ranks[step:] + 1
        key = ranks * (size + int(ranks.max()) + 2) + later
        order = np.argsort(key, kind="stable")
        fresh = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        ranks = np.empty(size, np.int64)
        ranks[order] = fresh
        if fresh[-1] == size - 1 or step >= size:
            return order
        step *= 2


class FmIndex:
    """Counts and locates patterns in a sequence of symbols; 0 ends a run and is in no pattern."""

    def __init__(self, text: np.ndarray, alphabet: int):
        ends = np.flatnonzero(text == 0)
        ranks = text + len(ends)
        ranks[ends] = np.arange(len(ends))  # every end differs, so suffixes differ within their run
        order = suffix_order(ranks)
        self.last = text[order - 1]
        self.before = np.searchsorted(np.sort(text), np.arange(alphabet + 1))
        sampled = (order % SAMPLED == 0) | (self.last == 0)
        self.sample = np.where(sampled, order, -1)
        self.levels = []
        now = self.last
        for bit in reversed(range(max(1, int(alphabet).bit_length()))):
            ones = (now >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)])))
            now = np.concatenate([now[ones == 0], now[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the last column before the place."""
        begin = np.zeros_like(place)
        for bit, ones in self.levels:
            one, zeros = (symbol >> bit) & 1 == 1, len(ones) - 1 - ones[-1]
            begin, place = (np.where(one, zeros + ones[x], x - ones[x]) for x in (begin, place))
        return place - begin

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each pattern."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.last))
        for step in range(patterns.shape[1]):
            on = np.flatnonzero((lengths > step) & (high > low))
            symbol = patterns[on, lengths[on] - 1 - step]
            low[on] = self.before[symbol] + self.rank(symbol, low[on])
            high[on] = self.before[symbol] + self.rank(symbol, high[on])
        return low, np.maximum(high, low)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Where sorted suffixes begin, walking back to the nearest sampled one."""
        suffix, steps = suffix.copy(), np.zeros(len(suffix), np.int64)
        while len(on := np.flatnonzero(self.sample[suffix] < 0)):
            symbol = self.last[suffix[on]]
            suffix[on] = self.before[symbol] + self.rank(symbol, suffix[on])
            steps[on] += 1
        return self.sample[suffix] + steps


def _occurrences(words: np.ndarray, bounds: np.ndarray, windows: Windows
                 ) -> tuple[np.ndarray, np.ndarray]:
    """First words of all occurrences, and the windows that occur there."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(windows.symbols) or not len(words):
        return none
    symbol = np.searchsorted(windows.vocabulary, words)
    symbol[symbol == len(windows.vocabulary)] = 0
    symbol = np.where(windows.vocabulary[symbol] == words, symbol + 1, 0)
    known = symbol > 0
    first = known.copy()
    first[1:] &= ~known[:-1]
    inner = bounds[(bounds > 0) & (bounds < len(words))]
    first[inner] = known[inner]
    first = np.flatnonzero(first)
    gaps = np.flatnonzero(~known)
    end = np.append(gaps, len(words))[np.searchsorted(gaps, first)]
    end = np.minimum(end, bounds[np.searchsorted(bounds, first, "right")])
    long = end - first >= windows.lengths.min()
    first, end = first[long], end[long]
    if not len(first):
        return none
    runs, place = spread(end - first + 1)  # one more for the end of the run
    origin = first[runs] + place
    text = np.where(origin < end[runs], symbol[np.minimum(origin, len(words) - 1)], 0)
    index = FmIndex(text, len(windows.vocabulary))
    low, high = index.search(windows.symbols, windows.lengths)
    window, nth = spread(high - low)
    return origin[index.locate(low[window] + nth)], window


def _covered(size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    steps = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(steps)[:size] > 0


def _find(windows: Windows, last: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(SEPARATORS)
        for batch in (part for whole in batches for part in portions(whole, "text")):
            data, offsets = text_buffer(batch.column("text"))
            words, begins, ends, bounds = find_words(data, offsets, codes)
            at, window = _occurrences(words, bounds, windows)
            before = batch.column("hits")
            rows = np.repeat(np.arange(len(batch)), before.value_lengths().to_numpy())
            spans = before.flatten()
            hit = _covered(len(words), np.concatenate([at, bounds[rows] + spans.field("start").to_numpy()]),
                           np.concatenate([at + windows.lengths[window],
                                           bounds[rows] + spans.field("end").to_numpy()]))
            total = np.concatenate([[0], np.cumsum(hit)])
            first = hit.copy()
            first[1:] &= ~hit[:-1]
            inner = bounds[:-1][bounds[:-1] < len(words)]
            first[inner] = hit[inner]
            first = np.flatnonzero(first)
            misses = np.flatnonzero(~hit)
            end = np.append(misses, len(words))[np.searchsorted(misses, first)]
            end = np.minimum(end, bounds[np.searchsorted(bounds, first, "right")])
            row = np.searchsorted(bounds, first, "right") - 1
            chars = np.zeros((len(first), 2), np.int64)
            for r in np.unique(row):
                begin = offsets[r]
                seen = np.cumsum((data[begin:offsets[r + 1]] & 0xC0) != 0x80)
                mine = row == r
                chars[mine, 0] = seen[begins[first[mine]] - begin] - 1
                chars[mine, 1] = seen[ends[end[mine] - 1] - begin - 1]
            items = [set(x or ()) for x in batch.column("items").to_pylist()]
            found = np.unique(np.stack([np.searchsorted(bounds, at, "right") - 1, window], 1), axis=0)
            for r, w in found.tolist():
                items[r].update(windows.names[i] for i in windows.owner[
                    windows.owner_bounds[w]:windows.owner_bounds[w + 1]] if windows.names[i] is not None)
            edges = np.searchsorted(row, np.arange(len(batch) + 1))

            def pairs(x, y, edges=edges):
                return list_array(pa.StructArray.from_arrays(
                    [pa.array(x, pa.int32()), pa.array(y, pa.int32())], ["start", "end"]), edges)

            out = {"row": batch.column("row"),
                   "hits": pairs(first - bounds[row], end - bounds[row]),
                   "items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
            if last:
                out |= {"n_words": pa.array(np.diff(bounds)),
                        "n_hit": pa.array(total[bounds[1:]] - total[bounds[:-1]]),
                        "spans": pairs(chars[:, 0], chars[:, 1])}
            else:
                out["text"] = batch.column("text")
            yield pa.RecordBatch.from_pydict(out)
    return run


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, width: int) -> Iterator[Windows]:
    items, chars = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")
                                       ).toLocalIterator():
        items.append((item, text))
        chars += len(text or "")
        if chars >= BLOCK_CHARS:
            yield Windows(items, width)
            items, chars = [], 0
    yield Windows(items, width)


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text", width: int = 13) -> DataFrame:
    """Per row of ``docs``: what of it stands in a benchmark item.

    A window is ``width`` successive words of an item, case apart; a shorter
    item is one window as a whole. Columns: the id, ``n_words``, ``n_hit``
    (words inside any occurrence of a window), ``items`` (ids as text, sorted),
    ``spans`` (the hit passages as code points, merged, end exclusive).

    NULL, empty and wordless texts and items have no words and no windows. An
    item with a NULL id hits words but isn't listed. Repeated items count once,
    repeated documents each give a row, an empty benchmark hits nothing.
    """
    found = docs.select(F.col(id_col).alias("row"), F.col(text_col).cast("string").alias("text"),
                        F.expr(f"cast(array() AS {SPANS})").alias("hits"),
                        F.expr("cast(array() AS array<string>)").alias("items"))
    kind = found.schema["row"].dataType.simpleString()
    blocks = _blocks(benchmark, item_col, item_text_col, width)
    windows = next(blocks)
    while windows:
        following = next(blocks, None)
        found = found.mapInArrow(_find(windows, not following), f"row {kind}, hits {SPANS}, items array<string>, " + (
            "text string" if following else f"n_words long, n_hit long, spans {SPANS}"))
        found, windows = stored(found) if following else found, following
    return found.select(F.col("row").alias(id_col), "n_words", "n_hit", "items", "spans")


def contaminated(n_words: F.Column, n_hit: F.Column) -> F.Column:
    """Whether hit words make up a twentieth of a document or more."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def without_spans(text: F.Column, spans: F.Column) -> F.Column:
    """``text`` without the given passages; what stood on both sides is joined by a line break."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.char_length(text)))
    pieces = F.zip_with(starts, ends, lambda a, b: F.trim(F.substring(text, a + 1, b - a)))
    return F.array_join(F.filter(pieces, lambda p: p != ""), "\n")
