"""Languages of whole texts, and of their parts where a text mixes several.

Each word gets a score per language from the three-byte sequences in it, whose
frequencies are counted over all documents with a known language. The script a
word is written in (ranges of first bytes) leaves only languages that use it.
Viterbi's algorithm then labels all words of a document at once: changing the
language costs ``SWITCH``, so a few odd words don't break a passage, while a
passage in another language becomes a span of its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import find_words, list_array, text_buffer, word_codes

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
BUCKETS = 1 << 15
SWITCH = 8.0
#: A language uses a script if this share of its words is written in it.
LEAST_SHARE = 0.01
#: First and last lead bytes of scripts in UTF-8: Greek, Cyrillic, Armenian and Hebrew, Arabic and
#: its neighbours, Indic and other South Asian, kana, Han, Hangul. Anything else counts as Latin.
SCRIPTS = [(0xCD, 0xCF), (0xD0, 0xD3), (0xD4, 0xD7), (0xD8, 0xDF), (0xE0, 0xE1), (0xE3, 0xE3), (0xE4, 0xE9), (0xEA, 0xED)]
_LETTER = re.compile(rb"[A-Za-z]")
SPANS = "array<struct<start:int,end:int,lang:string>>"


def _script_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for script, (first, last) in enumerate(SCRIPTS, 1):
        table[first:last + 1] = script
    return table


def _sequences(data: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The bucket of the three bytes that end at each byte; bytes outside words count as one."""
    folded = np.zeros(256, np.int64)
    folded[128:] = np.arange(128, 256)
    folded[97:123] = folded[65:91] = np.arange(97, 123)
    part = folded[data[max(begin - 2, 0):end]]
    part = np.concatenate([np.zeros(max(0, 2 - begin), np.int64), part])
    return ((part[:-2] * 7919 + part[1:-1] * 263 + part[2:]) * 40503 >> 6) % BUCKETS


def _each_slice(data: np.ndarray, begins: np.ndarray, size: int = 1 << 20):
    """Ranges of words whose bytes fill about ``size``, with the range of these bytes."""
    word = 0
    while word < len(begins):
        then = max(int(np.searchsorted(begins, begins[word] + size)), word + 1)
        yield word, then, int(begins[word]), int(begins[then]) if then < len(begins) else len(data)
        word = then


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes, scripts, counts = word_codes(SEPARATORS), _script_table(), {}
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        _, begins, _, bounds = find_words(data, offsets, codes)
        languages, index = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
        of_word = np.repeat(index, np.diff(bounds))
        for first, last, begin, end in _each_slice(data, begins):
            at = begins[first:last] - begin
            sequence, inside = _sequences(data, begin, end), codes[data[begin:end]] != 0
            script = np.maximum.reduceat(scripts[data[begin:end]], at)
            of_byte = np.repeat(of_word[first:last], np.diff(np.append(at, end - begin)))
            for k in np.unique(of_word[first:last]):
                total = counts.setdefault(languages[k], np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                total += np.bincount(np.concatenate([sequence[inside & (of_byte == k)],
                                                     BUCKETS + script[of_word[first:last] == k]]), minlength=len(total))
    for language, total in counts.items():
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(bucket), pa.string()),
                                          "bucket": pa.array(bucket, pa.int32()), "n": pa.array(total[bucket])})


class Model:
    """Log-frequencies of byte sequences by language, and which languages use a script."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        seen, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
        self.scores = np.log(seen / seen.sum(0)).astype(np.float32)
        used = scripts >= LEAST_SHARE * np.maximum(scripts.sum(0), 1)
        used[~used.any(1)] = True
        self.barred = np.where(used, 0, -50).astype(np.float32)

    def words(self, data: np.ndarray, begins: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """A score for each word and language."""
        out, scripts = np.zeros((len(begins), len(self.languages)), np.float32), _script_table()
        for first, last, begin, end in _each_slice(data, begins):
            at = begins[first:last] - begin
            scores = self.scores[_sequences(data, begin, end)] * (codes[data[begin:end]] != 0)[:, None]
            out[first:last] = np.add.reduceat(scores, at, axis=0) + self.barred[
                np.maximum.reduceat(scripts[data[begin:end]], at)]
        return out


def best_labels(scores: np.ndarray, bounds: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The likeliest language of every word, for all documents side by side (Viterbi)."""
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begin, counts = bounds[:-1][order], counts[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    source = np.zeros(len(scores), np.int16)  # the best language just before a change at this word
    stays = np.ones(scores.shape, bool)
    active = np.searchsorted(-counts, -np.arange(1, counts[0] + 1), "right")
    total = scores[begin[:active[0]]].astype(np.float64)
    for step in range(1, counts[0]):
        n, at = active[step], begin[:active[step]] + step
        now = total[:n]
        source[at] = now.argmax(1)
        change = now.max(1, keepdims=True) - switch
        stays[at] = now >= change
        total[:n] = np.maximum(now, change) + scores[at]
    state = total.argmax(1).astype(np.int16)
    for step in range(counts[0] - 1, -1, -1):
        at = begin[:active[step]] + step
        labels[at] = now = state[:active[step]]
        state[:active[step]] = np.where(stays[at, now], now, source[at])
    return labels


def _label(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, names = word_codes(SEPARATORS), np.array([*model.languages, "und"], object)
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            _, begins, ends, bounds = find_words(data, offsets, codes)
            labels = best_labels(model.words(data, begins, codes), bounds) if model.languages else np.zeros(len(begins), int)
            row = np.repeat(np.arange(len(batch)), np.diff(bounds))
            letters = np.zeros((len(batch), len(model.languages) + 1))
            np.add.at(letters, (row, labels), ends - begins)
            best, share = letters.argmax(1), letters.max(1) / np.maximum(letters.sum(1), 1)
            for r in range(len(batch)):
                text = data[offsets[r]:offsets[r + 1]]
                if not _LETTER.search(text) and not any(map(str.isalpha, text.tobytes().decode())):
                    best[r], share[r] = len(model.languages), 0
            first = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (row[1:] != row[:-1]))[:len(labels)])
            first = first[best[row[first]] < len(model.languages)]
            last = np.append(first[1:], len(labels))
            last = np.minimum(last, bounds[row[first] + 1]) - 1
            several = np.bincount(row[first], minlength=len(batch)) > 1
            start, end = begins[first] - offsets[row[first]], ends[last] - offsets[row[first]]
            of = row[first]
            for r in np.unique(of):  # bytes to code points
                mine = slice(*np.searchsorted(of, [r, r + 1]))
                if several[r]:
                    seen = np.cumsum((data[offsets[r]:offsets[r + 1]] & 0xC0) != 0x80)
                    start[mine], end[mine] = seen[start[mine]] - 1, seen[end[mine] - 1]
                else:
                    text = data[offsets[r]:offsets[r + 1]]
                    lead = np.count_nonzero((text[:start[mine][0]] & 0xC0) != 0x80)
                    end[mine] = lead + np.count_nonzero((text[start[mine][0]:end[mine][0]] & 0xC0) != 0x80)
                    start[mine] = lead
            spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32()),
                                                pa.array(names[labels[first]], pa.string())], ["start", "end", "lang"])
            yield pa.RecordBatch.from_pydict({
                "doc": batch.column("doc"), "lang_pred": pa.array(names[best], pa.string()), "score": pa.array(share),
                "spans": list_array(spans, np.searchsorted(of, np.arange(len(batch) + 1)))})
    return run


def identify_languages(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred``, ``score`` and ``spans`` (start, end, lang; code points).

    ``known`` holds the texts and languages to learn from; rows without either
    are left out. ``lang_pred`` has most of the letters, ``score`` is its share of
    them. A text that is NULL or has no letter is ``und`` with score 0 and no
    spans, as is every text if no language is known.
    """
    learned = known.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = (learned.where("text IS NOT NULL AND lang IS NOT NULL").mapInArrow(_count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(_label(Model(languages, counts)), f"doc {kind}, lang_pred string, score double, spans {SPANS}"
                            ).withColumnRenamed("doc", id_col)
