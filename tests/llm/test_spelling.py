"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from tillroll.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found(spark, counts: dict[str, int]):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "word string")


def test_equals_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    pool = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 5))) for _ in range(120)}
    counts = {w: rng.choice([1, 2, 3, 7, 30, 200]) for w in pool}  # ties are common
    got = spelling.spelling_variants(found(spark, counts), least_length=1, least_count=1, ratio=3)
    assert {tuple(r) for r in got.collect()} == brute_force(counts, 3)


def test_runs_of_equal_letters_count_once(spark):
    counts = {"aaaaaa": 5, "aaaaaaa": 5, "aaaaab": 5, "baaaaaa": 50}
    got = spelling.spelling_variants(found(spark, counts))
    assert {tuple(r) for r in got.collect()} == brute_force(counts, 5)


def test_chains_of_forms_end_at_one_root(spark):
    chain = ["".join("b" if i < k else "a" for i in range(6)) for k in range(7)]
    counts = {w: 2**k for k, w in enumerate(chain)}
    got = spelling.spelling_variants(found(spark, counts), least_count=1, ratio=2)
    assert {tuple(r) for r in got.collect()} == brute_force(counts, 2)
    assert {r.root for r in got.collect()} == {chain[-1]}


def test_words_of_odd_texts(spark):
    long = "Wörtlich " * 200_000
    docs = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (3, "Straßen STRASSEN ÀÉÎõüÿ short x1abcdefg", 0), (3, "Straßen", 0), (None, "letters", 0), (4, long, 0)],
        "doc_id bigint, text string, word int",
    )
    got = Counter((r.doc_id, r.word) for r in spelling.words(docs).collect())
    assert got == {(3, "straßen"): 2, (3, "strassen"): 1, (3, "ÀÉÎõüÿ"): 1, (3, "abcdefg"): 1, (None, "letters"): 1, (4, "wörtlich"): 200_000}


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("abc",)], "word string")).collect() == []


def test_brute_force_itself():
    assert [one_edit(a, b) for a, b in itertools.pairwise(["abc", "abd", "ab", "ba", "bab", "bab"])] == [True, True, False, True, False]
