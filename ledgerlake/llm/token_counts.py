"""Token counts of whole texts without encoding the texts.

A byte-pair encoder first splits text into pre-tokens and never joins across
them. So each distinct pre-token of the corpus is encoded once, and a document's
count is the sum over its pre-tokens of how often it has them times their
pieces. The commonest pre-tokens, ``FREQUENT`` short ones at most, go to the
tasks that read the documents and are summed there; the others are joined.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import Encoder, chunks, tokenizer_file
from ledgerlake.llm.scratch import stored

#: The pre-tokens of byte-level encoders: contractions, letters, numbers and signs with a
#: space before them, and white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
FREQUENT, FREQUENT_CHARS = 200_000, 32
#: Chunks remembered by a task.
REMEMBERED = 500_000


def _special(definition: bytes) -> re.Pattern | None:
    strings = [re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
    return re.compile("|".join(strings)) if strings else None


def _segments(text: str | None, special: re.Pattern | None) -> list[str]:
    """The text between special tokens, which count as one token each."""
    return special.split(text or "") if special else [text or ""]


def _distinct(definition: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special, split = _special(definition), regex.compile(PRE_TOKENS)
        first, rest = Counter(), Counter()

        def flush():
            tokens = Counter()
            for space, counts in (("", first), (" ", rest)):
                for chunk, n in counts.items():
                    for token in split.findall(space + chunk):
                        tokens[token] += n
                counts.clear()
            return pa.RecordBatch.from_pydict({"token": pa.array(tokens.keys(), pa.string()),
                                               "n": pa.array(tokens.values(), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                for segment in _segments(text.as_py(), special):
                    parts = chunks(segment)
                    first[parts[0]] += 1
                    rest.update(parts[1:])
            if len(first) + len(rest) > REMEMBERED:
                yield flush()
        yield flush()
    return run


def _pieces(definition: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for batch in batches:
            tokens = encoder.tokenizer.encode_batch_fast(batch.column("token").to_pylist(), add_special_tokens=False)
            yield batch.append_column("pieces", pa.array([len(t.ids) for t in tokens], pa.int64()))
    return run


def _count(definition: bytes, frequent: dict[str, int]):
    """Rows without a token are documents with what their frequent pre-tokens sum to; others are rare ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special, split = _special(definition), regex.compile(PRE_TOKENS)
        known, rare = {}, {}

        def learn(chunk: str) -> int:
            tokens = split.findall(" " + chunk)
            if others := [t for t in tokens if t not in frequent]:
                rare[chunk] = others
            return sum(frequent.get(t, 0) for t in tokens)

        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, len(whole), 1000)):
                if len(known) > REMEMBERED:
                    known.clear()
                    rare.clear()
                rows, tokens, counts = [], [], []
                for row, text in enumerate(batch.column("text").to_pylist()):
                    segments = _segments(text, special)
                    total, others = len(segments) - 1, Counter()
                    for segment in segments:
                        parts = chunks(segment)
                        for token in split.findall(parts.pop(0)):
                            if token in frequent:
                                total += frequent[token]
                            else:
                                others[token] += 1
                        for chunk in set(parts):
                            if chunk not in known:
                                known[chunk] = learn(chunk)
                        total += sum(map(known.__getitem__, parts))
                        for chunk in parts:
                            if chunk in rare:
                                others.update(rare[chunk])
                    rows += [row] * (1 + len(others))
                    tokens += [None, *others]
                    counts += [total, *others.values()]
                yield pa.RecordBatch.from_pydict({
                    **{c: batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc", "row", "n_bytes")},
                    "token": pa.array(tokens, pa.string()), "n": pa.array(counts, pa.int64())})
    return run


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None) -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Counts equal those of the tokenizer without added special tokens; the
    strings of special tokens inside a text count as these tokens. NULL and
    empty texts have none. Repeated rows and NULL ids each give a row.
    """
    definition = tokenizer_file(tokenizer)
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    vocabulary = stored(texts.select("text").mapInArrow(_distinct(definition), "token string, n long")
                        .groupBy("token").agg(F.sum("n").alias("n"))
                        .mapInArrow(_pieces(definition), "token string, n long, pieces long"))
    frequent = {t.token: t.pieces for t in vocabulary.where(F.length("token") <= FREQUENT_CHARS)
                .orderBy(F.desc("n"), "token").limit(FREQUENT).select("token", "pieces").toLocalIterator()}
    kind = texts.schema["doc"].dataType.simpleString()
    rows = stored(texts.select("doc", F.monotonically_increasing_id().alias("row"),
                               F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
                  .mapInArrow(_count(definition, frequent), f"doc {kind}, row long, n_bytes long, token string, n long"))
    rare = (rows.where("token IS NOT NULL").join(vocabulary.select("token", "pieces"), "token")
            .groupBy("row").agg(F.sum(F.col("n") * F.col("pieces")).alias("others")))
    return (rows.where("token IS NULL").join(rare, "row", "left")
            .select(F.col("doc").alias(id_col), "n_bytes",
                    (F.col("n") + F.coalesce("others", F.lit(0))).alias("n_tokens")))
