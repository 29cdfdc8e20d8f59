"""Long link chains, short benchmark items, and columns named like the operators' own."""

from __future__ import annotations

import random
import re

import numpy as np

from tillroll.llm import decontaminate, link_trust, simhash


def test_distrust_reaches_the_end_of_a_long_chain(spark):
    # made-up hosts: each links to the next, and the last to a blocked one
    url = lambda i: f"http://h{i}.example/" if i < 32 else "http://bad.net/"
    pages = [(i, url(i), f'<a href="{url(i + 1)}">next</a>' if i < 32 else "") for i in range(33)]
    got = link_trust.judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    assert {r.page_id for r in got.collect() if r.verdict == "block"} == set(range(33))


def test_short_items_equal_an_alignment_of_all_pairs(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(12)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(3, 9)))) for i in range(25)] + [(99, "alpha beta gamma")]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 25)))) for i in range(80)] + [(99, "alpha x beta y gamma")]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    number = {w: i for i, w in enumerate(sorted({w for _, t in items + docs for w in re.findall(r"\w+", t)}))}
    codes = lambda text: np.array([number[w] for w in text.split()], np.int32)
    score = lambda item, doc: decontaminate.align(codes(item), codes(doc))[0] / (2 * len(item.split())) if doc else 0
    expected = {(d, i) for d, doc in docs for i, item in items if score(item, doc) >= decontaminate.MIN_SCORE}
    assert (99, 99) in expected and {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_own_columns_keep_their_values(spark):
    rows = [(1, "one two three four five six seven", 7, 8, 9), (2, "one two three four five six seven", 5, 5, 5), (3, "quite another text of some words here", 4, 3, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _print int, _root int, _key int")
    assert sorted(map(tuple, simhash.drop_near_duplicates(docs).collect())) == [rows[0], rows[2]]
    benchmark = spark.createDataFrame([(1, "quite another text of some words")], "item_id bigint, text string")
    assert sorted(map(tuple, decontaminate.drop_leaks(docs, benchmark).collect())) == rows[:2]
