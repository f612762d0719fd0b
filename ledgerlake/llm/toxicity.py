"""Toxicity of whole texts from a learned lexicon that tolerates misspellings.

The lexicon holds word stems and whole words that toxic documents have and
others lack. Its trie is intersected with a Levenshtein automaton of one edit
into a single table, which reads all words of a batch side by side, a letter a
step; most words leave it after two or three. What stands around a hit tells
quotation from abuse: a quoted or reported term weighs ``QUOTED`` of a direct
one. A logistic regression on the weighted hits gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.sampling import sampled
from ledgerlake.llm.words import find_words, portions, text_buffer, word_codes

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Labelled documents that lexicon and regression are fitted on, at most.
LABELLED = 20_000
TERMS = 200
#: Different terms that a task counts before it passes their counts on.
COUNTED = 200_000
#: A term is in this share of the toxic documents at least, and so many times likelier there.
LEAST_SHARE, LEAST_RATIO = 0.004, 20
#: Terms of so many bytes match with one edit too.
MISSPELLED = 5
QUOTED = 0.3
CONTEXT = 60
OPENING, CLOSING = re.compile(rb'["(]|\xe2\x80[\x98\x9c\x9e]|\xc2\xab'), re.compile(rb'[")]|\xe2\x80[\x99\x9c\x9d]|\xc2\xbb')
#: Words that report speech, in English, German, French and Spanish.
REPORTING = re.compile(rb"\b(said|says|wrote|called|quoted?|sagte|schrieb|nannte|zitat|dit|appel|cit|dijo|escribi|llam)", re.I)


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word (ending in ``$``) and stem occurs; a term may come repeatedly."""
    word = re.compile(r"[^\W\d_]+")
    seen = {True: Counter(), False: Counter()}

    def counts() -> pa.RecordBatch:
        terms = list(seen[True].keys() | seen[False].keys())
        return pa.RecordBatch.from_pydict({"term": pa.array(terms, pa.string()),
                                           "toxic": pa.array([seen[True][t] for t in terms], pa.int64()),
                                           "other": pa.array([seen[False][t] for t in terms], pa.int64())})

    for batch in (part for whole in batches for part in portions(whole, "text")):
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            words = set(word.findall((text or "").lower()))
            seen[toxic == 1].update({w[:k] for w in words for k in range(4, min(len(w), 12) + 1)}
                                    | {w[:40] + "$" for w in words if len(w) > 2})
            if len(seen[True]) + len(seen[False]) > COUNTED:
                yield counts()
                seen = {True: Counter(), False: Counter()}
    yield counts()


def choose_terms(rows: list[tuple[str, int]]) -> list[str]:
    """From terms with their toxic documents: those that no longer term nearly equals and no shorter one covers."""
    support, longer = dict(rows), Counter()
    for term, n in rows:
        longer[term[:-1]] = max(longer[term[:-1]], n)
    chosen: list[str] = []
    for term in sorted(support, key=lambda t: (len(t), t)):
        if longer[term] < 0.9 * support[term] and not any(term.startswith(c) for c in chosen):
            chosen.append(term)
    return sorted(chosen, key=lambda t: (-support[t], t))[:TERMS]


class Automaton:
    """The lexicon's trie with up to one edit, as one table of states by letters.

    ``verdict`` of a state: 2 where a word that ends there is in the lexicon, 1
    where it is one edit away. State 0 is dead, 1 the start.
    """

    def __init__(self, terms: list[str]):
        words = [(t.rstrip("$").encode(), t.endswith("$")) for t in terms]
        letters = sorted({b for w, _ in words for b in w})
        self.letters = np.zeros(256, np.int64)
        self.letters[letters] = np.arange(1, len(letters) + 1)
        self.letters[65:91] = self.letters[97:123]
        trie = {b""} | {w[:k] for w, _ in words for k in range(len(w) + 1)}
        loose = {w[:k] for w, _ in words if len(w) >= MISSPELLED for k in range(len(w) + 1)}
        children = {node: [c for c in letters if node + bytes([c]) in trie] for node in trie}
        stems, whole = {w for w, end in words if not end}, {w for w, end in words if end}

        def closed(places: set) -> frozenset:
            """With letters of the lexicon left out, and stems passed turned into lasting hits."""
            places = places | {(n + bytes([c]), 1) for n, e in places if n is not None and e == 0
                               for c in children[n] if n + bytes([c]) in loose}
            hits = {(None, e) for n, e in places if n is None or n in stems and (e == 0 or len(n) >= MISSPELLED)}
            return frozenset({p for p in places if p[0] is not None} | hits)

        def after(places: frozenset, letter: int | None) -> frozenset:
            following = set()
            for node, edits in places:
                if node is None:
                    following.add((None, edits))
                    continue
                if letter in children[node]:
                    following.add((node + bytes([letter]), edits))
                if edits == 0:
                    following |= {(node + bytes([c]), 1) for c in children[node] if node + bytes([c]) in loose}
                    following |= {(node, 1)} if node in loose else set()
            return closed(following)

        states, table, queue = {frozenset(): 0, closed({(b"", 0)}): 1}, [[0] * (len(letters) + 1)], [closed({(b"", 0)})]
        for places in queue:
            row = []
            for letter in [None, *letters]:
                then = after(places, letter)
                if then not in states:
                    states[then] = len(states)
                    queue.append(then)
                row.append(states[then])
            table.append(row)
        self.table = np.array(table)
        self.verdict = np.array([max([0, *(2 - e for n, e in places if n is None or n in whole and (
            e == 0 or len(n) >= MISSPELLED))]) for places in states])

    def read(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words that hit, and their verdicts."""
        word, state, step, hits, verdicts = np.arange(len(begins)), np.ones(len(begins), np.int64), 0, [], []
        while len(word):
            state = self.table[state, self.letters[data[begins[word] + step]]]
            step += 1
            done = ends[word] - begins[word] == step
            found = done & (self.verdict[state] > 0)
            hits.append(word[found])
            verdicts.append(self.verdict[state[found]])
            on = ~done & (state > 0)
            word, state = word[on], state[on]
        hits, verdicts = np.concatenate([[], *hits]).astype(int), np.concatenate([[], *verdicts]).astype(int)
        order = np.argsort(hits)
        return hits[order], verdicts[order]


def quoted(before: bytes, after: bytes) -> bool:
    """Whether a term between these contexts is quoted or reported rather than said."""
    marks = [m.end() for m in OPENING.finditer(before)]
    return bool(len(marks) % 2 and CLOSING.search(after)) or bool(REPORTING.search(before))


def _hits(automaton: Automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = word_codes(SEPARATORS)
        for batch in (part for whole in batches for part in portions(whole, "text")):
            data, offsets = text_buffer(batch.column("text"))
            _, begins, ends, bounds = find_words(data, offsets, codes)
            hits, verdicts = automaton.read(data, begins, ends)
            counts = np.zeros((len(batch), 4), np.int64)
            for row, begin, end, verdict in zip(np.searchsorted(bounds, hits, "right") - 1, begins[hits],
                                                ends[hits], verdicts, strict=True):
                spoken = quoted(data[max(begin - CONTEXT, offsets[row]):begin].tobytes(),
                                data[end:min(end + CONTEXT, offsets[row + 1])].tobytes())
                counts[row, 2 * (verdict == 1) + spoken] += 1
            keep = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(c) for c in counts.T],
                names=[*keep, "direct", "quoted", "near", "near_quoted"])
    return run


HITS = "direct long, quoted long, near long, near_quoted long"


def _features(direct, quoted, near, near_quoted, log=np.log1p) -> list:
    return [log(direct + QUOTED * quoted), log(near + QUOTED * near_quoted)]


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(labels)), features])
    weights, penalty = np.zeros(x.shape[1]), ridge * np.diag([1e-3, *[1.0] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic") -> DataFrame:
    """Per row of ``docs``: its id, ``score`` (0 to 1) and its hits: ``direct``, ``quoted``, ``near``, ``near_quoted``.

    ``labels`` (id, 1 for toxic or 0) is what may be learned from; NULL labels
    are left out, and of repeated ids one counts. Without labels, or with one
    kind only, every score is the share of toxic labels. NULL and empty texts
    have no hits and get the score that follows from none.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    known = labels.select(F.col(id_col).alias("doc"), F.col(label_col).cast("int").alias("toxic"))
    sample = sampled(texts, known.where("toxic IN (0, 1)"), "doc", LABELLED)
    terms = sample.select("text", "toxic").mapInArrow(_terms, "term string, toxic long, other long")
    size = sample.groupBy("toxic").count().collect()
    size = {r["toxic"]: r["count"] for r in size}
    toxic, other = size.get(1, 0), size.get(0, 0)
    rows = (terms.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
            .where((F.col("toxic") >= max(3, LEAST_SHARE * toxic))
                   & (F.col("toxic") * (other + 1) >= LEAST_RATIO * (F.col("other") + 0.5) * (toxic + 1)))
            .orderBy(F.desc("toxic"), "term").limit(50 * TERMS).select("term", "toxic").collect()) if toxic and other else []
    automaton = Automaton(choose_terms([tuple(r) for r in rows]))
    kind = texts.schema["doc"].dataType.simpleString()
    if toxic and other:
        fitted = sample.select("toxic", "text").mapInArrow(_hits(automaton), f"toxic int, {HITS}").toPandas()
        weights = fit(np.column_stack(_features(*(fitted[c] for c in ("direct", "quoted", "near", "near_quoted")))),
                      fitted["toxic"].to_numpy(float))
    else:
        share = (toxic + 0.5) / (toxic + other + 1)
        weights = np.array([np.log(share / (1 - share)), 0, 0])
    found = texts.mapInArrow(_hits(automaton), f"doc {kind}, {HITS}")
    features = _features(*map(F.col, ("direct", "quoted", "near", "near_quoted")), log=F.log1p)
    logit = sum((F.lit(float(w)) * x for w, x in zip(weights[1:], features, strict=True)), F.lit(float(weights[0])))
    return found.select(F.col("doc").alias(id_col), (1 / (1 + F.exp(-logit))).alias("score"),
                        "direct", "quoted", "near", "near_quoted")
