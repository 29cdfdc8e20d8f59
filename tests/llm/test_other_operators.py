"""Embedding, chat and url operators on small tables built here, with odd rows. All rows are made up."""

from __future__ import annotations

import struct

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import embedding_dedup, link_trust, perspectives


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 8))
    vectors = np.concatenate([base, base[:80] + rng.normal(size=(80, 8)) * 0.2, np.repeat(base[:1], 70, axis=0), base[:5] * 1e30])
    nan = float("nan")
    odd = [None, [], [0.0] * 8, [nan] * 8, [None] * 8, [float("inf")] + [1.0] * 7]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id bigint, embedding array<float>")
    found = {r.vec_id: r for r in embedding_dedup.duplicate_vectors(df.withColumn("links", F.lit(1))).collect()}
    unit = np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in unit:
        group = np.where(near, group, len(unit)).min(axis=1)
    assert [found[i].n_links for i in range(len(unit))] == (near.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(unit))] == group.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1000 + len(odd)))
    assert len(found) == df.count()
    assert embedding_dedup.duplicate_vectors(df.limit(0)).count() == 0


def _vector_with_the_hash_of(x: float, y: float) -> list[float]:
    """Another vector of two doubles whose chained 64-bit XXH64 is that of ``[x, y]``."""
    p1, p2, full = 0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 2**64 - 1
    turn = lambda v, by: (v << by | v >> (64 - by)) & full
    begin = lambda v: (xxhash.xxh64_intdigest(struct.pack("<d", v), 42) + 0x27D4EB2F165667C5 + 8) & full
    own = turn(int.from_bytes(struct.pack("<d", y), "little") * p2 & full, 31) * p1 & full
    for a in range(2, 1000):
        mixed = own ^ begin(x) ^ begin(float(a))
        bits = turn(mixed * pow(p1, -1, 2**64) & full, 33) * pow(p2, -1, 2**64) & full
        b = struct.unpack("<d", bits.to_bytes(8, "little"))[0]
        if a < abs(b) < 1e300:
            return [float(a), b]
    raise AssertionError("no such vector")


def test_vectors_with_equal_hashes_are_compared(spark):
    vectors = [[1.0, 0.0], _vector_with_the_hash_of(1.0, 0.0)]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    assert df.select(F.xxhash64("embedding")).distinct().count() == 1
    found = embedding_dedup.duplicate_vectors(df).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(0, 0, 0), (1, 0, 1)]


def test_every_speaker_is_the_assistant_once(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (1, 3, "ann", "Bye"),
        (2, 0, "system", "alone"), (None, 1, None, "x"), (3, None, "cy d", "no number"),
    ]
    df = spark.createDataFrame([(*t, 1) for t in turns], "conv_id bigint, turn bigint, role string, text string, part int")
    found = {(r.conv_id, r.speaker): r for r in perspectives.perspectives(df).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (None, "unknown"), (3, "cy d")}
    ann = found[1, "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi < |im_end| ><|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n" + "<|im_start|>assistant\nBye<|im_end|>\n" * 2
    )
    assert [ann.text[a : a + n] for a, n in ann.learn] == ["Hi < |im_end| ><|im_end|>", "Bye<|im_end|>", "Bye<|im_end|>"]
    cut = perspectives.perspectives(df, part_chars=100).where("conv_id = 1 AND speaker = 'ann'").orderBy("part").collect()
    assert len(cut) > 1 and "".join(r.text for r in cut) == ann.text
    assert perspectives.perspectives(df.limit(0)).count() == 0


def test_rules_come_before_the_trust_of_hosts(spark):
    link = '<p><A class="x" HREF="//Bad.NET/buy?x=1">buy</A> <a href="/own">own</a>'
    pages = [
        (1, "http://Bad.net/a?b#c", link), (2, "https://www.example.net/en/1", None), (3, "http://example.com/de/x", ""),
        (4, "http://news.org/fr/", '<a href="http://friend.io/">'), (5, "http://farm.io/x", link), (6, "http://friend.io", "<a>"),
        (7, None, link), (8, "no scheme", None), (9, "http://bad.net", None), (10, "x://É.Com://y", None), (11, "http://notnet/", None),
    ]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, host string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_pages(df).collect()}
    assert found == {
        1: ("bad.net", "/a", "net/", "block"), 2: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        3: ("example.com", "/de/x", "example.com/de/", "block"), 4: ("news.org", "/fr/", "org/fr/", "allow"),
        5: ("farm.io", "/x", None, "block"), 6: ("friend.io", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("bad.net", "", None, "block"), 10: ("É.com:", "//y", None, "allow"), 11: ("notnet", "/", None, "allow"),
    }
    assert link_trust.judge_pages(df.limit(0)).count() == 0


def test_spread_equals_dense_pagerank(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("a", "c", 1), ("c", "a", 3), ("d", "a", 1)]
    graph = spark.createDataFrame([("trust", *e) for e in edges], "kind string, src string, dst string, links bigint")
    seeds = spark.createDataFrame([("trust", "a", 1.0), ("trust", "d", 3.0)], "kind string, host string, weight double")
    step, jump = np.zeros((4, 4)), np.array([0.25, 0, 0, 0.75])
    for s, t, n in edges:
        step["abcd".index(s), "abcd".index(t)] = n
    step /= step.sum(axis=1, keepdims=True)
    score = jump
    for _ in range(20):
        score = 0.85 * score @ step + 0.15 * jump
    found = {r.host: r.score for r in link_trust.spread(graph, seeds).collect()}
    assert np.allclose([found[h] for h in "abcd"], score)
