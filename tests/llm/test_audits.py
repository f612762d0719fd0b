"""Source divergence, personal data and whitening against plain Python versions.
All texts, addresses and numbers are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import divergence, personal_data, queries
from ledgerlake.llm.divergence import source_divergence
from ledgerlake.llm.eigenpairs import largest_eigenpairs
from ledgerlake.llm.personal_data import find_personal_data
from ledgerlake.llm.whitening import whiten

DOCS = "doc_id long, text string, lang string, source string"


def expected_divergence(rows, least):
    """Every value from the definition, term by term with Python's whole numbers."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[a-z\x80-\U0010ffff]+", lowered)
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    found = set()
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= least]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        def price(p, q):
            return (p - q) ** 2 // (p + q)

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, own in groups.items():
            pairs = [(sum(price(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(price(p[s][t], q[t]), t) for t in kept if own[t] and p[s][t] > q[t]]
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda v: (-v[0], v[1].encode()))
                found |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)
                          if part == "pair" or rank <= 10}
    return found


@pytest.mark.parametrize("slice_size", [divergence.SLICE, 9])
def test_divergence_equals_definition(spark, monkeypatch, slice_size):
    monkeypatch.setattr(divergence, "SLICE", slice_size)
    words = ["Haus", "tree", "été", "ÉTÉ", "a1b", "x", "tree tree", "", "naïve-tree", "日本"]
    rows = [(i, " ".join(words[j % 10] for j in range(i % 7, i % 7 + i % 5 * 3)), ["en", "de", None][i % 3],
             ["s1", "s2", "s3", "", None][i % 5]) for i in range(60)]
    rows += [(100, None, "en", "silent"), (101, "rare words", "fr", "s1"), (102, "", "fr", "s2"), rows[7], rows[7]]
    docs = spark.createDataFrame(rows, DOCS).withColumn("term", F.lit("clash")).withColumn("n", F.lit(1))
    assert {tuple(r) for r in source_divergence(docs, least_docs=4).collect()} == expected_divergence(rows, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def expected_spans(text):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15)}
    found = [(m.start(), list(kinds).index(k), m.end(), k) for k, (pattern, fits) in kinds.items()
             for m in re.finditer(pattern, text) if fits(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(k, start, end) for start, _, end, k in sorted(found)]


ODD_TEXTS = [
    None, "", "no data", "é€😀 a@b.c_x@d.e.f@g.h", "x@y.z.", "@a.b", "a@b", "1.2.3.4.5.6.7.8", "256.1.1.1 0001.0.0.0255",
    "4111 1111 1111 1111", "4111-1111 1111-1112", "+1 (499) 555-6503.", "+1", "+12 3", "+1 (269) 555-3296 4111111111111111",
    "9" * 30_000, "a" * 50_000 + "@b.c", "a.b@" * 500 + "c.d", "1-" * 5000 + "1", "token=ab4111111111111111cd", "+49 30 1234567\n+49",
]


def test_personal_data_equals_plain_patterns(spark):
    texts = ODD_TEXTS + ["call me: +1 (499) 555-%04d now" % i for i in range(40)] + [
        f"card no 41111111111111{i:02d} end" for i in range(60)] * 2
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.withColumn("row", F.lit(1)).withColumn("spans", F.lit("clash")).withColumn("kind", F.lit(2))
    found = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.kind, s.start, s.end) for s in found[i] if s.strict] == expected_spans(text or ""), text[:80]
    run_on = [(s.kind, ODD_TEXTS[14][s.start:s.end]) for s in found[14]]
    assert run_on == [("phone", "+1 (269) 555-3296"), ("card", "4111111111111111")]
    assert all(s.strict for i in range(3) for s in found[i])


def test_personal_data_without_examples(spark):
    docs = spark.createDataFrame([(1, "mail a@b.org"), (2, None)], "doc_id long, text string")
    assert [len(r.spans) for r in find_personal_data(docs).orderBy("doc_id").collect()] == [1, 0]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_personal_data_learns_from_all_examples(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(personal_data, "_thresholds", lambda scored, f=personal_data._thresholds: (
        seen.append(scored.agg(F.sum("times")).first()[0]), f(scored))[1])
    docs = spark.range(45_000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'card 4111111111111112', concat('mail a', id, '@b.org')) AS text")
    find_personal_data(docs)
    assert seen == [45_000]


def test_personal_data_digests(spark, scratch):
    import hashlib
    texts = ["a@b.org 1.2.3.4", None, "x"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = queries.personal_data_in_documents(spark, scratch).orderBy("doc_id").collect()
    assert tuple(rows[0]) == (0, 1, 1, 0, 0, hashlib.sha256(b"email:0:7,ip:8:15").hexdigest(), "email:0:7,ip:8:15")
    assert tuple(rows[1]) == (1, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


@pytest.mark.parametrize("size, count", [(5, 8), (60, 8), (300, 4)])
def test_eigenpairs_equal_dense_solver(size, count):
    part = np.random.default_rng(size).standard_normal((size, size)) * np.linspace(1, 3, size)
    matrix = part.T @ part
    values, vectors = largest_eigenpairs(lambda block: matrix @ block, size, count)
    right, exact = np.linalg.eigh(matrix)
    assert np.allclose(values, right[::-1][:count], rtol=1e-12)
    assert np.abs(np.abs((vectors * exact[:, ::-1][:, :count]).sum(0)) - 1).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * right[-1]


def test_whitening_equals_dense_version(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, 12)) * np.linspace(1, 2, 12)).tolist()
    bad = [None, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, []]
    rows = [(i, v) for i, v in enumerate(vectors + [vectors[0]] + bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("id", F.lit("clash"))
    found = whiten(table).toPandas().sort_values(["component", "vec_id"])
    x = np.floor(np.array(vectors + [vectors[0]]) * 1024).astype(int) + 100_000
    n, centred = len(x), x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == n * 8 and set(found.n) == {n} and found.identity_error.max() < 1e-10
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, x.sum(0), strict=True)) for row in x]
    for k in range(8):
        part = found[found.component == k + 1]
        want = centred @ directions[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.abs(np.abs(part.whitened.to_numpy()) - np.abs(want)).max() < 1e-9
        assert part.explained.iloc[0] == pytest.approx(values[-1 - k] / values.sum(), rel=1e-12)
        assert part.deviation.tolist() == exact


def test_whitening_of_few_vectors(spark):
    def table(rows):
        return spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    assert whiten(table([])).count() == 0
    assert whiten(table([[1.0, 2.0]] * 3)).count() == 0
    line = whiten(table([[0.0, 0.0], [1.0, 1.0], [5.0], [7.0]])).collect()
    assert {(r.vec_id, r.component, r.n, round(abs(r.whitened), 9)) for r in line} == {
        (0, 1, 2, 1.0), (1, 1, 2, 1.0), (2, 1, 2, 1.0), (3, 1, 2, 1.0)}
