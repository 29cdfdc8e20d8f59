"""Find training texts that contain benchmark items, edited copies included.

A document is aligned with benchmark items by the Smith-Waterman algorithm,
which allows for words that were replaced, added or left out.

Only alignments that cannot succeed are skipped. Two matches in a row are
either two successive words in both texts, or an edit between them costs a
point. So an alignment scores at most one more than the item's words and its
pairs of successive words that the document holds. No pair is left out for
being common.

Of a long item a part is a leak too: its excerpts are looked for like items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.staging import staged, unused

MIN_WORDS = 3  # shorter items are everyday phrases
MATCH, MISMATCH, GAP = 2, -1, -1  # the bounds below rely on these
MIN_SCORE = 0.6  # of what the whole item would score against itself
EXCERPT, EXCERPT_SCORE = 50, 0.8  # words of a long item that count as a leak on their own, and how well they must align
ITEM_BYTES = 16 << 20  # benchmark text that is broadcast at once; more is taken in several passes

WORDS = re.compile(r"\w+").findall


class Items(NamedTuple):
    """A slice of the benchmark: word numbers, its items as such numbers, and their pairs of successive words.

    The words of item ``i`` are ``words[begin[i]:begin[i + 1]]``. ``pairs`` are
    the distinct pairs in sorted order; ``holders`` names the item of every
    occurrence, from ``first[p]`` to ``first[p + 1]``. Excerpts follow the
    items and are numbered on; ``whole`` names the item that each belongs to.
    """

    number: dict[str, int]
    ids: list
    words: np.ndarray
    begin: np.ndarray
    pairs: np.ndarray
    first: np.ndarray
    holders: np.ndarray
    whole: np.ndarray


def _pairs(codes: np.ndarray, size: int) -> np.ndarray:
    """A number from 0 up for each two successive words of ``size`` known ones, -1 where one is unknown."""
    a, b = codes[:-1].astype(np.int64), codes[1:]
    return np.where((a < 0) | (b < 0), -1, a * size + b)


def read_items(rows: list[tuple], least: float = MIN_SCORE) -> Items:
    """Index items given as ``(id, text)``, and excerpts of those of which an excerpt scores less than ``least``."""
    texts = [WORDS((text or "").lower()) for _, text in rows]
    number = {w: i for i, w in enumerate(sorted({w for words in texts for w in words}))}
    words = [np.array([number[w] for w in t], np.int32) for t in texts]
    long = [i for i, w in enumerate(words) if least * len(w) > EXCERPT_SCORE * EXCERPT and len(w) > EXCERPT]
    parts = [(i, at) for i in long for at in [*range(0, len(words[i]) - EXCERPT, EXCERPT // 2), len(words[i]) - EXCERPT]]
    whole = np.array([*range(len(words)), *(i for i, _ in parts)], np.int64)
    words += [words[i][at : at + EXCERPT] for i, at in parts]
    keys = [_pairs(w if len(w) >= MIN_WORDS else w[:0], len(number)) for w in words]
    flat = np.concatenate([np.empty(0, np.int64), *keys])
    order = np.argsort(flat, kind="stable")
    pairs, first = np.unique(flat[order], return_index=True)
    holders = np.repeat(np.arange(len(keys)), [len(k) for k in keys])[order]
    begin = np.cumsum([0, *map(len, words)])
    return Items(number, [i for i, _ in rows], np.concatenate([np.empty(0, np.int32), *words]), begin, pairs, np.r_[first, len(flat)], holders, whole)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` up to its ``last``, and which of the ranges they are from."""
    size = last - first
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) + (first - np.cumsum(size) + size)[which], which


def _candidates(items: Items, codes: np.ndarray, pairs: np.ndarray, need: np.ndarray) -> np.ndarray:
    """Items of which a document holds enough words and pairs to score ``need``."""
    keys = np.unique(pairs[pairs >= 0])
    at = np.minimum(np.searchsorted(items.pairs, keys), len(items.pairs) - 1)
    shared = at[items.pairs[at] == keys]
    sharing, pairs_held = np.unique(items.holders[_ranges(items.first[shared], items.first[shared + 1])[0]], return_counts=True)
    # the words of a short item can be enough without two in succession
    size = np.diff(items.begin)
    found = np.union1d(sharing, np.flatnonzero((size >= MIN_WORDS) & (size + 1 >= need)))
    held = np.zeros(len(found), np.int64)
    held[np.searchsorted(found, sharing)] = pairs_held
    seen = np.zeros(len(items.number) + 1, bool)  # the last place is that of unknown words, -1
    seen[codes] = True
    seen[-1] = False
    place, which = _ranges(items.begin[found], items.begin[found + 1])
    return found[np.bincount(which, seen[items.words[place]], len(found)) + held + 1 >= need[found]]


def _passages(words: np.ndarray, codes: np.ndarray, pairs: np.ndarray, need: float, size: int) -> list[tuple[int, int]]:
    """Stretches of a document that hold every alignment with ``words`` that scores ``need``."""
    held = np.isin(codes, words).astype(np.int64)
    held[1:] += (pairs >= 0) & np.isin(pairs, _pairs(words, size))
    # an added word costs a point, so no alignment that is any longer scores enough
    width = min(len(codes), len(words) + int(MATCH * len(words) - need))
    total = np.r_[0, np.cumsum(held)]
    starts = np.flatnonzero(total[width:] - total[: len(total) - width] + 1 >= need)
    parts = np.split(starts, np.flatnonzero(np.diff(starts) > width) + 1) if len(starts) else []
    return [(int(p[0]), int(p[-1]) + width) for p in parts]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two number sequences, and where it ends in the passage."""
    row, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    slope = GAP * np.arange(len(passage) + 1)
    for word in item:
        step = np.where(passage == word, MATCH, MISMATCH)
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + step)
        row = np.maximum.accumulate(new - slope) + slope  # gaps of any length along the passage
        top = int(np.argmax(row))
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _best(words: np.ndarray, codes: np.ndarray, passages: list[tuple[int, int]]) -> tuple[int, int, int]:
    """Score, begin and end of the best alignment in these stretches of a document."""
    best = (0, 0, 0)
    for low, high in passages:
        score, end = align(words, codes[low:high])
        if score > best[0]:
            best = (score, low, low + end)
    score, low, end = best
    _, back = align(words[::-1], codes[low:end][::-1])
    return score, end - back, end


def _search(batches: Iterator[pa.RecordBatch], items: Items, least: float) -> Iterator[pa.RecordBatch]:
    """Align each document with the items that it may contain."""
    need = MATCH * np.diff(items.begin) * np.where(np.arange(len(items.whole)) < len(items.ids), least, EXCERPT_SCORE)
    for batch in batches:
        out = []
        for i in range(batch.num_rows):
            text = WORDS((batch.column(1)[i].as_py() or "").lower())
            codes = np.fromiter(map(items.number.get, text, repeat(-1)), np.int32, len(text))
            pairs = _pairs(codes, len(items.number))
            leaks = {}
            for which in _candidates(items, codes, pairs, need):
                item = items.whole[which]
                words, whole = (items.words[items.begin[k] : items.begin[k + 1]] for k in (which, item))
                score, low, high = _best(words, codes, _passages(words, codes, pairs, need[which], len(items.number)))
                if score < need[which]:
                    continue
                if item != which:  # the excerpt may go on to both sides
                    score, low, high = _best(whole, codes, [(max(0, low - len(whole)), high + len(whole))])
                leaks[item] = max(leaks.get(item, (0, 0, 0)), (score / (MATCH * len(whole)), low, high))
            out += [(batch.column(0)[i].as_py(), item, *leak) for item, leak in leaks.items()]
        doc, which, score, low, high = zip(*out) if out else ((),) * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(which, pa.int32()), pa.array(score, pa.float64()),
             pa.array(low, pa.int64()), pa.array(high, pa.int64())],
            ["doc_id", "nth", "score", "first_word", "last_word"],
        )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, first_word, last_word`` for each item of ``benchmark`` found in ``docs``.

    ``docs(doc_id, text)`` is searched whole for each item of
    ``benchmark(item_id, text)``. ``score`` is the alignment score as a share
    of the item's own; the best passage reaches from ``first_word`` up to
    ``last_word``, counted in words from 0. Of items too long for that, about
    55 successive words that were copied are enough, whatever their share. Words are compared in lower case
    without punctuation. Null texts match nothing, nor do items of under three
    words. Repeated rows give repeated results.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // ITEM_BYTES) or 1
    leaks = []
    for n in range(passes):
        own = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        items = read_items([tuple(r) for r in own.select("item_id", "text").collect()], least)
        if len(items.pairs):
            leaks.append(_leaks_of(docs, items, least, own.select("item_id").schema[0].dataType.simpleString()))
    if not leaks:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, score double, first_word bigint, last_word bigint")
    return reduce(DataFrame.unionByName, leaks)


def _leaks_of(docs: DataFrame, items: Items, least: float, kind: str) -> DataFrame:
    found = staged(
        docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            partial(_search, items=items, least=least), "doc_id bigint, nth int, score double, first_word bigint, last_word bigint"
        ),
        "leaks",
    )
    names = docs.sparkSession.createDataFrame(list(enumerate(items.ids)), f"nth int, item_id {kind}")
    return found.join(F.broadcast(names), "nth").select("doc_id", "item_id", "score", "first_word", "last_word")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    key, name = F.xxhash64("text"), unused(docs, "_key")
    leaks = benchmark_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, least).select(F.col("doc_id").alias(name)).distinct()
    return docs.join(leaks, key == F.col(name), "left_anti")
