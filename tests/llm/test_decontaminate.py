"""Benchmark items in documents against plain shingle sets; texts are made up for the test."""

import random
import re

from campusflow.llm import decontaminate


def shingles(text, size=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_items_inside_long_documents(spark):
    pick = random.Random(4)

    def prose(size):
        return pick.choices([f"w{i}é" for i in range(3000)], k=size)
    items = [(i, " ".join(prose(size))) for i, size in enumerate([3, 5, 9, 16, 33, 60, 200])] + [(70, None), (71, ""), (None, "Only this")]
    docs = [(100, None, 1), (101, "", 1), (102, "only, THIS", 1), (None, items[5][1], 1), (103, "w" * 100_000, 1)]
    for i in range(60):
        words = items[i % 7][1].split()
        for _ in range(i % 4):
            words[pick.randrange(len(words))] = "changed"
        docs.append((i, " ".join(prose(pick.randrange(900)) + words + prose(pick.randrange(900))), 2))
    docs.append(docs[-1])
    wanted = sorted(((d, i, round(len(a & b) / len(a), 6)) for d, t, _ in docs for i, s in items
                     if (a := shingles(s)) and len(a & (b := shingles(t, len(min(a))))) >= 0.8 * len(a)), key=str)
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for characters in (10_000, 100):
        found = decontaminate.contained_items(frame, bench, item_characters=characters).collect()
        assert sorted(((d, i, round(c, 6)) for d, i, c in found), key=str) == wanted
    kept = decontaminate.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    leaks = {d for d, _, _ in wanted}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d for d, _, _ in docs if d not in leaks)
    shared = spark.createDataFrame([(1, items[5][1]), (1, "clean"), (None, items[5][1])], "doc_id long, text string")
    assert decontaminate.drop_contaminated(shared, bench).collect() == [(1, "clean")]
    assert decontaminate.contained_items(frame, bench.limit(0)).collect() == []


def test_very_short_items_are_never_missed():
    pick = random.Random(6)
    words = [f"w{i}" for i in range(4000)]
    for size in (1, 2, 4, 5, 6):
        items = [(i, " ".join(words[i * size: (i + 1) * size])) for i in range(300)]
        held = decontaminate.Items(items)
        for i, text in items:
            around = [" ".join(f"x{pick.randrange(9000)}" for _ in range(40)) for _ in range(2)]
            assert list(held.inside(f"{around[0]} {text}, {around[1]}", 0.8)) == [(i, 1.0)]


def test_signs_beyond_ascii_part_words():
    plain = "the river rose again on monday and the lower town was cut off from both of its bridges until"
    words = plain.split()
    fancy = "\u201cThe\xa0river rose\u2014again on\u2009Monday\u201d and\u2026 " + " ".join(words[7:])
    for item, text in ((plain, fancy), (fancy, plain)):
        assert list(decontaminate.Items([(1, item)]).inside(f"x y {text} z", 0.8)) == [(1, 1.0)]
