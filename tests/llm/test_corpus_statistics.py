"""Source mixes, source divergence and lexical search, against plain versions on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from promotally.llm import lexical_search, mixing, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, rank string, value string"
WORDS = ["alpha", "Beta", "gamma", "Éclair", "delta9", "x", "ß", "beta", "日本", "omega"]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: null and empty fields, a source with most rows, a very long text, repeated rows."""
    rng = random.Random(3)
    found = [(i, " ".join(rng.choices(WORDS, k=rng.randint(0, 30), weights=range(1, 11))) + rng.choice(["", "\n", "\t!"]),
              rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "B", "", None, "é"]), "r", None) for i in range(400)]
    found += [(400, None, "en", "a", "r", "v"), (401, "", "en", "silent", None, "v"), (402, "  \n", "fr", "a", None, None),
              (403, "alpha beta " * 30_000, "en", "a", None, None), (None, "alpha omega", "de", "b", None, None)]
    return found + [found[7]] * 3


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def filled(sizes: dict, weights: dict, mix: float, epochs: int) -> dict:
    """Targets by resharing the excess until no source is above its bound."""
    clamped: dict = {}
    while True:
        rest, weight = mix - sum(clamped.values()), sum(w for s, w in weights.items() if s not in clamped)
        level = {s: rest * w / weight for s, w in weights.items() if s not in clamped}
        over = {s: epochs * sizes[s] for s in level if level[s] >= epochs * sizes[s]}
        if not over:
            return clamped | level
        clamped |= over
        if len(clamped) == len(weights):
            return clamped


def test_mix_fills_targets_to_the_word(spark, rows, documents):
    sized = documents.withColumn("size", mixing.word_count(documents.text))
    weights = mixing.cycled_weights(documents, (5, 2, 1))
    mixed = mixing.mix(sized, weights, share=1.5, epochs=2).collect()
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = filled(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 1.5 * sum(sizes.values()), 2)
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 2 * r.size
    assert len(mixed) == len(rows) and {s: taken[s] - want[s] for s in names if abs(taken[s] - want[s]) > 0.5} == {}
    again = mixing.mix(sized.repartition(3), weights, share=1.5, epochs=2).collect()
    assert Counter(map(str, again)) == Counter(map(str, mixed))
    texts = mixing.mixed_texts(spark.createDataFrame(mixed, sized.schema.add("source_size", "long").add("target", "double")
                                                     .add("taken", "long")))
    assert texts.select(mixing.word_count(texts.text).alias("n")).groupBy().sum("n").first()[0] == sum(taken.values())


def test_mix_of_one_document_takes_part_of_it(spark):
    one = spark.createDataFrame([(1, "a b\n c d", "s", 4)], "doc_id long, text string, source string, size long")
    mixed = mixing.mix(one, spark.createDataFrame([("s", 1)], "source string, weight int"), share=1.5)
    assert [(r["copy"], r.text) for r in mixing.mixed_texts(mixed).collect()] == [(1, "a b\n c d"), (2, "a b")]


def plain_audit(rows, least: int, top: int) -> set:
    """The audit term by term and source by source."""
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]
        total = Counter()
        for s in sources:
            total.update(uses[lang, s])

        def shares(counts):
            n = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (n + 5 * len(kept)) for t in kept}
        of, whole = {s: shares(uses[lang, s]) for s in sources}, shares(total)
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(whole[t] - of[s][t], t.encode()) for t in kept if uses[lang, s][t] and of[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("least, top", [(1, 50), (30, 2), (1000, 50)])
def test_divergence_equals_the_plain_sums(rows, documents, least, top):
    found = source_divergence.audit(documents, least, top).collect()
    assert set(map(tuple, found)) == plain_audit(rows, least, top) and len(found) == len(set(found))


def plain_search(rows, text: str, top: int) -> list:
    def terms(t):
        return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w)
                       for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or ""))
    found = [(r[0], terms(r[1])) for r in rows]
    n, length = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    scores = []
    for doc, c in found:
        m = 10 + 90 * sum(c.values()) * n // length
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in o for _, o in found) + 1)))
                    * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
        if score > 0 and doc is not None:
            scores.append((-score, doc))
    return [(i, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top], 1)]


def test_search_equals_scoring_every_document(spark, rows, documents, monkeypatch):
    queries = [(1, "Gamma, ÉCLAIR!"), (2, None), (3, "x unknown"), (4, " ".join(WORDS)), (4, " ".join(WORDS)), (5, "日本 ß delta9")]
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 3)
    monkeypatch.setattr(lexical_search, "TILE_DOCUMENTS", 50)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 3)
    found = defaultdict(list)
    for r in lexical_search.search(documents, spark.createDataFrame(queries, "item_id long, text string")).collect():
        found[r.item_id].append((r.rank, r.doc_id, r.score))
    for item, text in queries:
        assert sorted(found[item]) == plain_search(rows, text, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    sized = none.withColumn("size", mixing.word_count(none.text))
    assert mixing.mix(sized, mixing.cycled_weights(none, (5, 2, 1)), share=1.5).count() == 0
    assert source_divergence.audit(none).count() == 0
    queries = spark.createDataFrame([(1, "alpha")], "item_id long, text string")
    assert lexical_search.search(none, queries).count() == 0
    assert lexical_search.search(queries.selectExpr("item_id as doc_id", "text"), queries.limit(0)).count() == 0
