"""Each operator against a plain version of itself, on small made-up texts with odd rows among them."""

from __future__ import annotations

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandcast.llm import decontaminate, exact, languages, lines, markup, mixing, near, packing, substrings, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, _id string, node long, size string"
WHITE = " \t\n\v\f\r"


def split(text):
    return [word for word in normal(text).split(" ") if word]


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages, a null id, nulls, blanks and a long text."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(1, 7))) for _ in range(400)]
    passage = draw.choices(vocabulary, k=45)
    texts = []
    for k in range(60):
        own = draw.choices(vocabulary, k=draw.randint(1, 120))
        if k % 4 == 0:
            own[len(own) // 2 : len(own) // 2] = passage[draw.randint(0, 10) :]
        texts.append(" ".join(own).replace(" ", "\n", k % 5))
    for k in range(12):
        copy = texts[k].split(" ")
        copy[draw.randrange(len(copy))] = "other"
        texts += [texts[k], " ".join(copy)]
    texts += [None, None, "", " \n\t ", "one", "ONE", "a b " * 60, " ".join(draw.choices(vocabulary, k=5000))]
    found = [(k, text, "aa", f"s{k % 3}" if k % 7 else None, "clash", 1, "clash") for k, text in enumerate(texts)]
    return [*found, (None, texts[1], None, None, None, None, None), found[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(docs, nothing, rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[normal(text)].append(doc_id)
    smallest = {key: min((i for i in ids if i is not None), default=None) for key, ids in groups.items()}
    expected = Counter((i, smallest[key], len(ids), i == smallest[key]) for key, ids in groups.items() for i in ids)
    assert Counter(tuple(row)[:4] for row in exact.exact_duplicates(docs).collect()) == expected
    assert exact.exact_duplicates(nothing).count() == 0


def normal(text):
    """The text with each run of white space as one space."""
    out = []
    for c in text or "":
        if c not in WHITE:
            out.append(c)
        elif not out or out[-1] != " ":
            out.append(" ")
    return "".join(out)


def test_repeated_passages(docs, nothing, rows):
    seen, expected = {}, {}
    for doc_id, text in sorted({(r[0], r[1]) for r in rows}, key=lambda r: (r[0] is None, r[0] or 0)):
        words, gone = split(text), set()
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k : k + 20]), (doc_id, k)) != (doc_id, k):
                gone.update(range(k, k + 20))
        expected[doc_id] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = substrings.remove_repeats(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: tuple(r)[1:] for r in got} == expected
    assert substrings.remove_repeats(nothing).count() == 0


def passages(spark, texts, partitions):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(partitions, "doc_id")
    return {r.doc_id: (r.n_removed, r.text) for r in substrings.remove_repeats(docs).collect()}


def test_passages_without_any_repeat_stay(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abc"]
    assert passages(spark, texts, 1) == {k: (0, text) for k, text in enumerate(texts)}


def test_passages_that_repeat_only_across_partitions(spark):
    shared = " ".join(f"s{k}" for k in range(25))
    texts = [f"first {shared}", *(" ".join(f"{k}x{j}" for j in range(30)) for k in range(10)), f"{shared} last"]
    assert passages(spark, texts, 12) == {k: (0, text) for k, text in enumerate(texts[:-1])} | {11: (25, "last")}


def linked(rows):
    """Size of each text's set of word pairs and the smallest id that links lead to, from comparing all pairs."""
    sets = {}
    for doc_id, text, *_ in rows:
        words = split((text or "").lower())
        sets[doc_id] = set(zip(words, words[1:], strict=False)) or set(words)
    pairs = [(a, b) for a, x in sets.items() for b, y in sets.items() if x and y and 100 * len(x & y) >= 80 * len(x | y)]
    group = {doc_id: doc_id for doc_id in sets}
    for _ in range(5):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b], key=lambda i: (i is None, i or 0))
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates(docs, nothing, rows):
    got = near.near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(rows)
    assert near.distinct_documents(docs, shingle_words=2).columns == docs.columns
    assert near.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("large", [1, 64])
def test_near_duplicates_among_many_similar_texts(spark, monkeypatch, large):
    """Most texts share two thirds of their pairs, which is too little; some have a closer partner."""
    monkeypatch.setattr(near, "LARGE", large)
    monkeypatch.setattr(near, "PAIRED", 4)
    monkeypatch.setattr(near, "BLOCK_SETS", 8)
    shared = [f"s{k}" for k in range(80)]
    texts = [[*shared, *(f"own{k}x{j}" for j in range(20))] for k in range(120)]
    texts += [[*own[:-3], "other"] for own in texts[::3]]
    rows = [(k, " ".join(words)) for k, words in enumerate(texts)]
    got = near.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    expected = linked(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert len({component for _, component in expected.values()}) == 120


def test_links_between_blocks():
    """Of four equal sets on the left, two in one component, three links join the one on the right."""
    left = {"node": [1, 2, 3, 4], "component": [1, 1, 3, 4], "inside": [True] * 4}
    both = {name: [*values, {"node": 5, "component": 5, "inside": False}[name]] for name, values in left.items()}
    group = pa.table(both | {"items": [b"12345678"] * 5})
    assert near.links_between_blocks(group, 80).to_pylist() == [{"a": 1, "b": 5}, {"a": 3, "b": 5}, {"a": 4, "b": 5}]


def test_benchmark_words(spark, docs, nothing, rows):
    items = [(1, " ".join(split(rows[0][1])[10:50]).upper()), (2, "one"), (3, None), (4, "..."), (2, "one"), (None, "one")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        own = split((text or "").replace("...", "").translate({k: k + 32 for k in range(65, 91)}))
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            windows[tuple(own[k : k + size])].add(item)
    expected = {}
    for doc_id, text, *_ in rows:
        words, hit, found = split((text or "").translate({k: k + 32 for k in range(65, 91)})), set(), set()
        for size in {len(window) for window in windows}:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    found |= own - {None}
        expected[doc_id] = (len(words), len(hit), len(found))
    got = decontaminate.contaminated_words(docs, bench).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in got} == expected
    assert decontaminate.contaminated_words(docs, bench.limit(0)).where("contaminated").count() == 0
    assert decontaminate.clean_documents(nothing, bench).columns == nothing.columns


def test_source_mix(docs, nothing, rows):
    got = mixing.mix_sources(docs).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in got:
        sizes[row.source] += row.size
        taken[row.source] += row.taken
        targets[row.source] = row.target
        assert row.taken <= 2 * row.size
    assert len(got) == len(rows) and sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[name] <= 2 * sizes[name] + 1e-6 for name in sizes)
    assert all(abs(taken[name] - targets[name]) <= 5000 for name in sizes)  # the longest text
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(nothing).count() == 0


def test_repeated_lines(spark, nothing):
    texts = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, None), (5, "\n\n\n\n"), (6, "k\nl\nm\nk\nl\nm")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in lines.repeated_lines(docs).collect()}
    assert got == {
        1: (4, 0, "a\nb\nc\nd"), 2: (6, 4, "x\ny"), 3: (2, 0, "a\nb"), 4: (0, 0, None), 5: (5, 0, "\n\n\n\n"), 6: (6, 3, "k\nl\nm"),
    }
    assert lines.repeated_lines(nothing).count() == 0


def test_packed_rows_give_every_token_back(docs, nothing, rows):
    encode = packing.encoding(packing.read_ranks()).encode_ordinary
    parts = defaultdict(list)
    for row in packing.pack_tokens(docs.where("doc_id > 0"), row_tokens=256).collect():
        ids, places = (np.frombuffer(x, np.uint16) for x in (row.input_ids, row.position_ids))
        for k, (doc_id, offset) in enumerate(zip(row.doc_ids, row.doc_offsets, strict=True)):
            begin, end = row.cu_seqlens[k : k + 2]
            assert list(places[begin:end]) == list(range(end - begin))
            parts[doc_id].append((offset, list(ids[begin:end])))
    got = {doc_id: [token for _, ids in sorted(own) for token in ids] for doc_id, own in parts.items()}
    assert got == {r[0]: [*encode(r[1] or ""), packing.END_ID] for r in rows if r[0]}
    assert packing.pack_tokens(nothing).count() == 0


def test_languages_on_texts_not_learned_from(spark, nothing):
    draw = random.Random(3)
    parts = {"aa": ["the", "ing", "ou", "st"], "bb": ["ción", "os", "que", "lla"]}
    made = [
        (k, " ".join("".join(draw.choices(parts[name], k=3)) for _ in range(20)), name)
        for k, name in enumerate(["aa", "bb"] * 40)
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = languages.learn_languages(docs.where("doc_id < 60"), languages.read_pieces())
    got = {r.doc_id: r.lang_pred for r in languages.identify_languages(docs.where("doc_id >= 60"), model).collect()}
    assert got == {k: name for k, _, name in made if k >= 60}
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + %"), (None, "the " * 3)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in languages.identify_languages(odd, model).collect()} == {1: "und", 2: "und", 3: "und", None: "aa"}
    assert languages.documents_in_known_languages(nothing, model).columns == nothing.columns
    foreign = [(5, "αυτό είναι ένα ελληνικό κείμενο"), (6, "xqzvkj wqxz jjkq zzxv qqwx")]  # the second is made up
    odd = odd.unionByName(spark.createDataFrame(foreign, odd.schema)).unionByName(docs.select("doc_id", "text").limit(3))
    assert [r.doc_id for r in languages.documents_in_known_languages(odd, model).collect() if r.doc_id in (1, 2, 3, 5, 6)] == [
        r.doc_id for r in docs.limit(3).collect() if r.doc_id in (1, 2, 3)
    ]
    none = languages.learn_languages(docs.withColumn("lang", F.lit(None).cast("string")), languages.read_pieces())
    assert languages.documents_in_known_languages(odd, none).count() == odd.count()


def test_toxicity_on_texts_not_learned_from(spark, nothing):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(300)]
    made = []
    for k in range(400):  # made-up insults, not words of any language
        toxic = k % 4 == 0
        made.append((k, " ".join(draw.choices(vocabulary, k=30) + ["zorgly", "quimpox"] * toxic), int(toxic), k % 2))
    docs = spark.createDataFrame(made, "doc_id long, text string, toxic int, quality int")
    chain = toxicity.learn_chain(docs, docs.where("doc_id < 300"), ["quality", "toxic"])
    got = toxicity.score_documents(docs.where("doc_id >= 300"), chain).collect()
    assert sum((r.p_toxic >= 0.5) == (r.doc_id % 4 == 0) for r in got) >= 99
    assert toxicity.score_documents(nothing, chain).count() == 0


def test_page_text():
    page = """<html><head><title>no</title></head><body><h1>A &amp; B</h1><p>one<br>two<p>three <span hidden>x</span>
    <ul><li>a<li>b<ul><li>c</ul></ul><script>"</p>"</script><div style="display: none">x</div>
    <table><tr><th>k<th>value<tr><td>long<td>1</table><pre> as\n  is</pre></body></html>"""
    assert markup.page_text(page) == (
        "A & B\n\none\ntwo\n\nthree\n\n- a\n- b\n  - c\n\nk     value\nlong  1\n\n as\n  is"
    )
    assert markup.page_text("") == "" and markup.page_text("<p>a" + "<div>" * 5000 + "b") == "a\n\nb"


@pytest.mark.parametrize(
    ("table", "text"),
    [
        ("<td>one<td>two", "one  two"),
        ("<tbody><td>one</td></tbody>", "one"),
        ("<form><tr><td>one<td>two</form><tr><td>three", "one  two\nthree"),
        ("<center><tr><td>one</td></tr></center>", "one"),
        ("<tr><form><td>one</td><td>two</td></form></tr>", "one  two"),
        ("<colgroup><col><tr><td>one", "one"),
        ("<caption>one<tr><td>two<td>three", "one\ntwo  three"),
        ("one<tr>two<td>four</td>five<td>six</td></tr><p>seven</p>", "one\ntwo\nfour  six\nfive\nseven"),
        ("<tr><td>one</td></tr><table><tr><td>two</table>", "one\ntwo"),
        ("<tr><td><table><tr><td>one</td></tr></tbody></table></td><td>two</td></tr>", "one  two"),
        ("<noscript><tr><td>no</td></tr></noscript><tr><td hidden>no</td><td>one</td></tr>", "one"),
    ],
)
def test_page_text_keeps_all_of_a_table(table, text):
    assert markup.page_text(f"a<table>{table}</table>b") == f"a\n\n{text}\n\nb"


@pytest.mark.parametrize(
    ("table", "text"),
    [
        ("<tr><td colspan=2>wide one<td>b<tr><td>1<td>2<td>3", "wide one  b\n1  2      3"),
        ("<tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e", "a  b\n   c\nd  e"),
        ("<tr><td rowspan=9>a<td>b</tr></tbody><tbody><tr><td>c<td>d", "a  b\nc  d"),
        ("<tr><td colspan=x rowspan=0>a<td colspan=99999999>b<tr><td>c<td>d", "a  b\nc  d"),
        ("<tr><td>a<td rowspan=2 colspan=2>b<td>c<tr><td>d<td>e", "a  b  c\nd     e"),
    ],
)
def test_merged_cells_keep_columns_apart(table, text):
    assert markup.page_text(f"<table>{table}</table>") == text


def test_unmatched_end_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert markup.page_text("<b><table><td>" + "<span>" * n + "</b></i>" * n + "x") == "x"
        return time.process_time() - start

    assert seconds(40_000) < 8 * max(seconds(10_000), 0.05)


def test_text_of_a_table_of_pages(spark):
    rows = [(1, "u", "<p>a", "clash"), (1, "u", "<p>a", "clash"), (2, None, None, None), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = Counter(map(tuple, markup.extract_text(pages).collect()))
    assert got == {(1, "u", "a"): 2, (2, None, None): 1, (None, "v", ""): 1}
    assert markup.extract_text(pages.limit(0)).collect() == []


def test_page_text_of_tables_inside_each_other():
    assert markup.page_text("<table><td>a" * 2000) == " ".join("a" * 2000)


@pytest.mark.parametrize("body", ["<p>one", "one", "<b>one</b>", "\n<table><td>one</table>", "<center><title>no</title>one"])
def test_page_text_without_written_end_of_head(body):
    head = "<html><head>\n<meta charset=utf-8><title>no</title><style>no</style><noscript><p>no</p></noscript>"
    assert markup.page_text(head + body) == "one"
    assert markup.page_text("<title>no</title>" + body) == "one"


def test_exact_duplicates_with_one_shuffle_partition(spark):
    docs = spark.createDataFrame([(k, "same") for k in range(8)], "doc_id long, text string").repartition(4)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = exact.exact_duplicates(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(row)[:4] for row in got) == [(k, 0, 8, k == 0) for k in range(8)]


def test_repeated_texts_of_fewer_than_three_lines(spark):
    texts = [(1, "a\nb"), (2, "a\nb"), (3, "a"), (4, "a"), (5, "b\na"), (6, ""), (7, ""), (8, "a\nb\n"), (9, "x\na\nb"), (None, "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in lines.repeated_lines(docs).collect()}
    gone = {2: (2, 2, ""), 4: (1, 1, ""), None: (1, 1, "")}
    assert got == {doc_id: (text.count("\n") + 1, 0, text) for doc_id, text in texts} | gone


def test_near_duplicates_of_very_short_texts(spark):
    """Each second text lacks the last of five word pairs, so every two texts are just similar enough."""
    texts = [" ".join(f"w{k // 2}x{j}" for j in range(6 - k % 2)) for k in range(6000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near.near_duplicates(docs, shingle_words=2).select("doc_id", "component_id").collect()
    assert [r.doc_id for r in got if r.component_id != r.doc_id // 2 * 2] == []
