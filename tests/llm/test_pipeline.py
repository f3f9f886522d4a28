"""The corpus pipeline on made-up documents with planted cases."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

import corpus_pipeline
from promotally.llm.tokenizer_cache import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, count):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count))


def test_planted_cases_go_and_clean_documents_stay(spark, scratch):
    rng = random.Random(4)
    clean = {i: _prose(rng, 150) for i in range(60)}
    item, passage = _prose(rng, 25), _prose(rng, 60)
    # Made-up abuse: the words mean nothing, but only toxic documents have them.
    toxic = {i: f"{_prose(rng, 60)} zzgrub zzvile you zzgrub {_prose(rng, 20)}" for i in range(100, 140)}
    copies = {200: clean[3], 201: clean[4].replace(clean[4].split()[70], "changed", 1)}
    leaks = {210: f"{_prose(rng, 80)} {item} {_prose(rng, 80)}"}
    pasted = {220: f"{_prose(rng, 90)} {passage} {_prose(rng, 20)}", 221: f"{_prose(rng, 40)} {passage} {_prose(rng, 90)}"}
    texts = clean | toxic | copies | leaks | pasted
    rows = [(i, t, "en", "s", len(t)) for i, t in texts.items()] + [(230, None, None, None, None), (0, clean[0], "en", "s", len(clean[0]))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id: r for r in found}
    assert len(kept) == len(found) and set(kept) == set(clean) | set(pasted) | {201, 230}
    assert kept[201].text.split() == ["changed"]  # all that is new in a near copy
    assert passage in kept[220].text and passage not in kept[221].text
    library = Tokenizer.from_file(default_tokenizer())
    for r in found:
        assert r.text == texts.get(r.doc_id) or r.doc_id in (201, 221)
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
