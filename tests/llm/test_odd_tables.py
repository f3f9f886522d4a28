"""Corpus operators on empty tables, very long texts and clashing column names, with made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from promotally.llm import decontamination, host_reputation, licences, line_dedup, shards, simhash, toxicity

SCHEMA = "doc_id long, text string"


def _words(rng, count):
    return ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    """A classifier that knows one made-up insult."""
    rng = random.Random(1)
    texts = [" ".join(_words(rng, 8) + ["zzgrub"] * (i % 2)) for i in range(200)]
    return toxicity.fit(spark.createDataFrame([*enumerate(texts)], SCHEMA),
                        spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int"))


def test_empty_tables_give_empty_results(spark, scratch, model):
    documents = spark.createDataFrame([], SCHEMA)
    assert licences.find_notices(documents).count() == 0
    assert toxicity.score(documents, model).count() == 0
    outcomes = spark.createDataFrame([("a.com", 1)], "host string, good int")
    assert host_reputation.judge_urls(spark.createDataFrame([], "page_id long, url string"), outcomes).count() == 0
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, None)], "page_id long, url string")
    assert [r.verdict for r in host_reputation.judge_urls(pages, outcomes.limit(0)).collect()] == ["block"] * 2
    shards.write_shards(documents, f"{scratch}/shards", shards=8, seed=3)
    assert spark.read.schema(f"{SCHEMA}, slot long, shard int").parquet(f"{scratch}/shards").count() == 0


def test_very_long_texts_are_read_to_their_end(spark, model):
    rng = random.Random(2)
    long, passage, item = _words(rng, 400_000), _words(rng, 60), _words(rng, 30)
    text = " ".join([*long, *item, *passage, "zzgrub"]) + "\nReleased under the MIT License."
    documents = spark.createDataFrame([(1, " ".join(passage)), (2, text), (3, "short")], SCHEMA)
    cleaned = {r.doc_id: r for r in line_dedup.remove_repeated_passages(documents).collect()}
    assert cleaned[2].removed_words == 60 and cleaned[2].text.split()[-6:] == text.split()[-6:]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in decontamination.mark_leaks(documents, benchmark).collect()} \
        == {1: [], 2: [7], 3: []}
    assert [(r.doc_id, r.paragraph, r.family) for r in licences.find_notices(documents).collect()] == [(2, 1, "mit")]
    scores = {r.doc_id: r.toxicity for r in toxicity.score(documents, model).collect()}
    assert scores[2] > scores[3]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents.union(documents.where("doc_id = 2").selectExpr(
        "9", "concat(text, ' More')")), 4, 4).collect()}
    assert found[9].component_id == 2


def test_columns_with_clashing_names(spark, model):
    documents = spark.createDataFrame([(1, "Released under the MIT License.", "a", 5, "b", "c")],
                                      f"{SCHEMA}, toxicity string, words int, family string, paragraph string")
    row = toxicity.score(documents, model).first()
    assert row.words == 5 and row.family == "b" and 0 < row.toxicity < 1
    assert [(r.doc_id, r.paragraph, r.family) for r in licences.find_notices(documents).collect()] == [(1, 0, "mit")]


def test_shards_over_many_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(shards, "BUCKET_BYTES", 2_000)
    rows = [(i, f"text {i}" * (i % 9)) for i in range(500)]
    shards.write_shards(spark.createDataFrame(rows, SCHEMA), f"{scratch}/shards", shards=7, seed=3)
    found = [(r.shard, r.slot, r.doc_id) for r in spark.read.parquet(f"{scratch}/shards").orderBy("shard", "slot").collect()]
    assert sorted(r[2] for r in found) == list(range(500))
    sizes = np.bincount([r[0] for r in found])
    assert sizes.max() - sizes.min() <= 1 and [r[1] for r in found] == [i for size in sizes for i in range(size)]
    # In a random order, neighbours are about a third of the table apart.
    assert 130 < np.abs(np.diff([r[2] for r in found])).mean() < 200


@pytest.mark.parametrize("cut", [False, True])
def test_removed_passages_against_brute_force(spark, cut):
    """Whole copies go to the last word. Where first occurrences are cut short, half of each repeated run is sure to go."""
    rng = random.Random(3)
    passages, texts = [_words(rng, n) for n in (55, 60, 75, 90, 120)], []
    for _ in range(80):
        words = _words(rng, rng.randint(5, 60))
        for passage in rng.sample(passages, 2):
            low, high = (rng.choice([0, 0, 10, 30]), rng.choice([0, 0, 5, 20])) if cut else (0, 0)
            words += passage[low:len(passage) - high] + _words(rng, rng.randint(1, 40))
        texts.append(words)
    cleaned = {r.doc_id: set(r.text.split()) for r in line_dedup.remove_repeated_passages(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], SCHEMA)).collect()}
    sure, possible = line_dedup.LINE_WORDS + line_dedup.WINDOW - 1, line_dedup.LINE_WORDS
    seen = {sure: set(), possible: set()}
    for i, words in enumerate(texts):
        repeated = {}
        for size, runs in seen.items():
            own = [tuple(words[a:a + size]) for a in range(len(words) - size + 1)]
            repeated[size] = [run for run in own if run in runs]
            runs.update(own)
        assert set(words) - cleaned[i] <= {w for run in repeated[possible] for w in run}
        assert all(len(cleaned[i].intersection(run)) <= (sure - possible if cut else 0) for run in repeated[sure])
