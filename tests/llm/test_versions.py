"""Fingerprints that recover differing paragraphs, against plain comparisons of made-up texts."""

from __future__ import annotations

import random

from demandcast.llm import versions


def paragraphs(text):
    return set((text or "").split("\n")) - {""}


def test_versions_of_all_sizes(spark):
    """From no change to thousands of changed lines, where the first tables cannot hold the difference."""
    draw = random.Random(1)
    rows = []
    for k, (common, gone, added) in enumerate([(5, 0, 0), (5, 1, 0), (0, 3, 2), (900, 7, 4), (30, 60, 50), (10, 3000, 2500), (4000, 40, 0)]):
        lines = [f"line {draw.random()}" for _ in range(common + gone + added)]
        old, new = lines[: common + gone], lines[:common] + lines[common + gone :]
        draw.shuffle(new)
        rows.append((k, "\n".join(old), "\n".join(new), "clash"))
    rows += [(20, None, "", "x"), (21, None, "a", "x"), (22, "a\na\nb", "b\na", "x"), (22, "a\na\nb", "b\na", "x"), (None, "\n\n", None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, other string, place string")
    got = versions.compare_versions(texts, "text", ["other"]).collect()
    assert len(got) == len(rows)
    for row in got:
        old, new = paragraphs(row.text), paragraphs(row.other)
        assert (len(row.other_gone), len(row.other_added)) == (len(old - new), len(new - old))
        alike = 2 * len(old & new) / (len(old) + len(new)) if old or new else 1
        assert abs(row.near_other - alike) < 1e-9
        assert (row.fingerprint == row.other_fingerprint) == (old == new)
    assert versions.compare_versions(texts.limit(0), "text", ["other"]).collect() == []


def test_long_lines_are_cut_after_sentences(spark):
    sentences = [f"Sentence {k} has some words that make it long enough to count." for k in range(60)]
    rows = [(" ".join(sentences), " ".join([*sentences[:30], "Other words.", *sentences[:30]]))]
    row = versions.compare_versions(spark.createDataFrame(rows, "text string, other string"), "text", ["other"]).collect()[0]
    assert 0.4 < row.near_other < 1 and len(row.other_gone) > 5
