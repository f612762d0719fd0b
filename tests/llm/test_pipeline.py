"""The corpus pipeline on a small folder of tables. All texts are made up for the test,
insults and benchmark items included."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _spans string, _changed int"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiou") + rng.choice("bdfgklmnprst") for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    item, passage, copy = prose(1, 40), prose(2, 80), prose(3, 200)
    texts = {0: None, 1: "", 2: copy, 3: copy + " end", 4: "intro\n" + passage + "\n" + prose(4, 90),
             5: passage + "\n" + prose(5, 90), 6: prose(6, 50) + " " + item + " " + prose(7, 50)}
    texts |= {k: prose(k, 60) for k in range(10, 60)}
    texts |= {k: prose(k, 60) + " you vile grobnark grobnark" for k in range(60, 90)}
    rows = [(k, t, "en", "s", len(t or ""), "kept", 7) for k, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("item", item)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(k, 1, int(k >= 60)) for k in range(10, 85)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base, texts, item, passage


def test_stages_take_effect(spark, folder):
    base, texts, item, passage = folder
    docs, kept = spark.read.parquet(f"{base}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, base)
        assert result.columns == docs.columns
        kept[name] = {r.doc_id: r for r in result.collect()}
        docs = spark.createDataFrame(list(kept[name].values()), docs.schema)
    clean = {k for k in texts if k < 60}
    assert set(kept["toxicity"]) == set(kept["line dedup"]) == clean
    assert passage in kept["line dedup"][4].text and passage not in kept["line dedup"][5].text
    assert set(kept["near-duplicates"]) == clean - {3}
    last = kept["benchmark decontamination"]
    assert set(last) == clean - {3} and item not in last[6].text and last[6].n_chars == len(last[6].text)
    assert all(last[k].text == texts[k] for k in range(10, 60))
    assert {(r["_spans"], r["_changed"]) for r in last.values()} == {("kept", 7)}


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder[0]).collect()
    assert {r.doc_id for r in packed} == {k for k in folder[1] if k < 60} - {3}
    assert all(0 < r.length <= 1024 for r in packed)
