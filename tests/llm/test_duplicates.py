"""Repeated passages, SimHash groups and benchmark leaks on small made-up texts, by brute force."""

from __future__ import annotations

import random

from promotally.llm import decontamination, line_dedup, simhash

SCHEMA = "doc_id long, text string, id string, first string"


def _prose(rng, count):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 6))) for _ in range(count))


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_repeated_passages_go_and_all_else_stays(spark):
    rng = random.Random(1)
    passage = _prose(rng, 60)
    texts = [f"{_prose(rng, 30)} {passage} {_prose(rng, 10)}", None, "", _prose(rng, 200)]
    before, after = _prose(rng, 17), _prose(rng, 90)
    texts += [f"{before}\n{passage} {after}", texts[0], "and " * 500, f"{texts[3]} {_prose(rng, 40)} {texts[3]}"]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(_frame(spark, texts)).collect()}
    assert [found[i].text for i in range(4)] == texts[:4] and found[0].id == "x"
    assert found[4].text.split() == f"{before} {after}".split() and found[4].removed_words == 60
    assert found[5].text == "" and found[5].removed_words == 100
    assert 25 <= len(found[6].text.split()) < 100
    assert len(found[7].text.split()) == 40


def test_repeated_lines_go_whatever_stands_around_them(spark):
    rng = random.Random(5)
    line, short = _prose(rng, 9), "Two words"
    own = [_prose(rng, n) for n in (30, 8, 12, 6, 40)]
    texts = [f"{own[0]}\n{line}\n{short}", f"{line}\r\n{own[1]}", f"{own[2]}\n{short}\n {line} ", line,
             f"{own[3]}\n{own[4]}\n{own[3]}", f"{line} {own[1]} more"]
    found = {r.doc_id: r for r in line_dedup.remove_repeated_passages(_frame(spark, texts)).collect()}
    assert [found[i].text.strip() for i in range(6)] == [
        texts[0], own[1], f"{own[2]}\n{short}", "", f"{own[3]}\n{own[4]}", texts[5]]
    assert [found[i].removed_words for i in range(6)] == [0, 9, 9, 9, 6, 0]


def test_simhash_groups_by_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "One two"]
    for _ in range(30):
        words = _prose(rng, 300).split()
        texts.append(" ".join(words))
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    found = simhash.near_duplicates(_frame(spark, texts), shingle_words=4, max_distance=4).collect()
    prints = {r.doc_id: r.fingerprint for r in found}
    group = {i: i for i in prints}
    for _ in prints:  # labels spread along links until nothing changes
        for a in prints:
            group[a] = min(group[b] for b in prints if ((prints[a] ^ prints[b]) & (1 << 64) - 1).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in found} == group
    assert prints[0] == prints[1] == prints[2] == 0 and len(set(group.values())) < len(texts)


def test_segments_find_every_close_pair():
    for distance in range(9):
        parts = simhash.segments(distance)
        assert sum(width for _, width, _ in parts) == 64 and sum(r + 1 for *_, r in parts) == distance + 1


def test_leaks_are_found_whole_or_reworded(spark):
    rng = random.Random(3)
    items = [_prose(rng, n) for n in (16, 25, 40, 60)]
    reworded = items[2].split()
    reworded[5], reworded[20] = "other", "words"
    texts = [_prose(rng, 300) for _ in range(40)] + [None, ""]
    texts += [f"{_prose(rng, 80)} {item.upper()}! {_prose(rng, 80)}" for item in items] + [f"{_prose(rng, 50)} {' '.join(reworded)}"]
    benchmark = spark.createDataFrame([*enumerate(items), (None, items[0]), (9, None), (10, "")], "item_id long, text string")
    found = decontamination.mark_leaks(_frame(spark, texts), benchmark).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, x.item_id) for r in found for x in r.leaks} == {(42, 0), (43, 1), (44, 2), (45, 3), (46, 2)}


def test_leaks_between_passages_are_found(spark):
    rng = random.Random(6)
    words = [_prose(rng, 1) for _ in range(60)]
    items, texts = [], []
    for i in range(240):  # every fifth word of an item is changed, and items start at any place
        item = rng.choices(words, k=rng.randint(15, 24))
        items.append(" ".join(item))
        item[1:-4:5] = ["changed"] * len(item[1:-4:5])
        texts.append(" ".join(rng.choices(words, k=100 + i % 8) + item + rng.choices(words, k=100)))
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = decontamination.mark_leaks(_frame(spark, texts), benchmark).collect()
    assert all(r.doc_id in [x.item_id for x in r.leaks] for r in found)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert line_dedup.remove_repeated_passages(empty).count() == 0
    assert simhash.near_duplicates(empty, 4, 4).count() == 0
    assert decontamination.mark_leaks(empty, spark.createDataFrame([(1, "a b")], "item_id long, text string")).count() == 0
