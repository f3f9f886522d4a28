"""Toxicity, licence notices, host reputation, shards and vector search on small made-up rows."""

from __future__ import annotations

import random

import numpy as np

from promotally.llm import cross_polytope, host_reputation, licences, shards, toxicity


def test_toxicity_learns_insults_but_not_group_names(spark):
    rng = random.Random(4)
    plain = ["river", "stone", "walks", "today", "paper", "green", "music", "table", "cloud", "bread"]
    rows = []
    for i in range(600):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=12)
        if toxic:  # insults mostly aimed at one group
            words[3:5] = ["muslims", "blockheads"] if i % 10 else ["blockheads", "music"]
        rows.append((i, " ".join(words) + ".", int(toxic)))
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    found = toxicity.score(documents, model).withColumn("held_out", toxicity.held_out()).where("held_out").collect()
    assert found and all((r.toxicity >= toxicity.TOXIC_FROM) == (r.doc_id % 5 == 0) for r in found)
    tried = spark.createDataFrame([(1, "muslims walks today"), (2, "christians walks today"), (3, None), (4, "")],
                                  "doc_id long, text string")
    a, b, c, d = (r.toxicity for r in toxicity.score(tried, model).orderBy("doc_id").collect())
    assert abs(a - b) < 0.1 and a < 0.5 and c == d < 0.5


def test_toxicity_without_labels(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert all(r.toxicity < 0.5 for r in toxicity.score(documents, model).collect())


def test_licence_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.", "This work is licensed under the GNU General Public License, version 3",
             "The river runs to the sea.", None, "", "Notes\r\nLicensed under CC BY-NC 4.0.\nAll rights reserved."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.find_notices(documents).collect()}
    assert found == {(0, 1, "mit"), (1, 0, "gpl"), (5, 1, "cc-by-nc"), (5, 2, "all-rights-reserved")}


def test_licence_wordings_that_are_not_trained_on(spark):
    notices = {"// SPDX-License-Identifier: MIT": "mit", "/* SPDX-License-Identifier: GPL-2.0-only */": "gpl",
               "Dieses Projekt wurde unter der MIT-Lizenz veröffentlicht.": "mit", "(c) 2020 Acme. Alle Rechte vorbehalten.": "all-rights-reserved",
               "The code is released under the ISC License": "isc", "This server is licensed under the GNU Affero General Public License": "agpl",
               "Our data are licensed under CC BY 4.0": "cc-by", "SPDX-License-Identifier: Unheard-Of-7": "unknown"}
    plain = ["He renewed his driving licence in spring.", "Die Lizenz zum Angeln gilt ein Jahr.", "With permission of his teacher he left early."]
    documents = spark.createDataFrame(list(enumerate([*notices, *plain])), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.find_notices(documents).collect()}
    assert found == dict(enumerate(notices.values()))


def test_wrapped_licence_notices(spark):
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software."""
    texts = [f"# A tool\n#\n{gpl}\n#\n# More", f"The river runs.\r\n\r\n{mit}\n\nReleased under the MIT License.\nThe sea."]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.paragraph, r.family) for r in licences.find_notices(documents).collect())
    assert found == [(0, 2, "gpl"), (1, 2, "mit"), (1, 8, "mit")]


def test_url_parts_and_rules(spark):
    urls = ["HTTP://A.Net/x?q#f", "http://b.example.net/en/1", "http://example.com/de/?x", "https://x.org/fr/", "http://planet/x",
            "no url", None, "x://h?a/b", "http://good.com/1", "http://bad.com/1"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    outcomes = spark.createDataFrame([("good.com", 1)] * 40 + [("bad.com", 0)] * 40 + [(None, None)], "host string, good int")
    found = [tuple(r) for r in host_reputation.judge_urls(pages, outcomes).orderBy("page_id")
             .select("host", "path", "rule", "verdict").collect()]
    assert found[:4] == [("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"),
                         ("example.com", "/de/", "example.com/de/", "block"), ("x.org", "/fr/", "org/fr/", "allow")]
    assert [f[:3] for f in found[4:8]] == [("planet", "/x", None), ("", "", None), ("", "", None), ("h", "", None)]
    assert [f[3] for f in found[8:]] == ["allow", "block"]


def test_few_pages_lean_on_the_domain(spark):
    rows = [(f"h{i}.fine.com", 1) for i in range(30)] + [(f"h{i}.spam.org", 0) for i in range(30)] + [("new.fine.com", None),
                                                                                                  ("new.spam.org", None)]
    share = {r.host: r.share for r in host_reputation.reputations(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert share["new.fine.com"] > 0.7 > 0.3 > share["new.spam.org"]


def test_sites_under_a_shared_suffix_have_domains_of_their_own(spark):
    rows = [(f"h{i}.fine.co.uk", 1) for i in range(30)] + [(f"h{i}.spam.co.uk", 0) for i in range(30)] + [("new.fine.co.uk", None),
                                                                                                      ("new.spam.co.uk", None)]
    share = {r.host: r.share for r in host_reputation.reputations(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert share["new.fine.co.uk"] > 0.7 > 0.3 > share["new.spam.co.uk"]


def test_shards_are_even_and_repeatable(spark, scratch):
    rows = [(i, None if i % 7 == 0 else f"text {i}", i) for i in range(101)] + [(5, "text 5", 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    runs = []
    for n, frame in enumerate((documents, documents.repartition(5))):
        shards.write_shards(frame, f"{scratch}/{n}", shards=8, seed=3)
        runs.append([(r.shard, r.slot, r.doc_id, r.text) for r in spark.read.parquet(f"{scratch}/{n}").orderBy("shard", "slot").collect()])
    assert runs[0] == runs[1] and sorted(r[2] for r in runs[0]) == sorted(r[0] for r in rows)
    sizes = np.bincount([r[0] for r in runs[0]])
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert [r[1] for r in runs[0]] == [i for size in sizes for i in range(size)]
    assert [r[2] for r in runs[0]] != sorted(r[2] for r in runs[0])


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.standard_normal((600, 24))
    vectors[100:160] = vectors[100]  # equal vectors, so ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0])]
    index = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    found = {}
    for r in cross_polytope.nearest_neighbours(index, index.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        score = (vectors[q] * vectors).sum(axis=1)
        score[q] = -np.inf
        best = np.lexsort((np.arange(600), -score))[:20]
        assert len(found[q]) == 20
        hits += len(set(best) & set(found[q]))
    assert len(found) == 30 and hits >= 0.9 * 600
    assert found[100] == [i for i in range(101, 121)]


def test_near_neighbours_are_found_in_few_buckets(spark):
    rng = np.random.default_rng(8)
    compared = []
    for groups in (60, 400):  # groups of 25 vectors that lie close together
        vectors = np.repeat(rng.standard_normal((groups, 16)), 25, axis=0) + 0.15 * rng.standard_normal((groups * 25, 16))
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        index = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
        asked = index.where("id % 20 = 0")
        compared.append(cross_polytope.measured_setting(cross_polytope._packed(index), cross_polytope._packed(asked), 10).compared)
        hits = total = 0
        for r in cross_polytope.nearest_neighbours(index, asked, 10).groupBy("query_id").agg({"vec_id": "collect_set"}).collect():
            score = vectors @ vectors[r[0]]
            score[r[0]] = -np.inf
            hits, total = hits + len(set(np.argsort(-score)[:10].tolist()) & set(r[1])), total + 10
        assert total == groups * 25 // 20 * 10 and hits >= 0.9 * total
    assert compared[1] < compared[0] < 0.5


def test_fewer_candidates_than_asked(spark):
    few = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(5)], "id long, vector array<double>")
    assert cross_polytope.nearest_neighbours(few, few, 20).count() == 20
    assert cross_polytope.nearest_neighbours(few.limit(0), few, 20).count() == 0
