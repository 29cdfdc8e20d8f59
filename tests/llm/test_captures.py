"""WARC archives: exact round trips, revisits, and the merged index against a plain sort."""

from __future__ import annotations

import datetime as dt
import gzip
import random

import pytest

from tillroll.llm import captures, warc

SCHEMA = "page_id bigint, url string, html string, captured_at timestamp, payload string"
DAY = dt.datetime(2024, 5, 6, 7, 8, 9)


def archive(spark, tmp_path, rows: list[tuple], **options):
    """Pages as (page_id, url, html), captured one minute apart."""
    pages = spark.createDataFrame([(*r, DAY + dt.timedelta(minutes=i), "other") for i, r in enumerate(rows)], SCHEMA)
    return captures.write_archives(pages.repartition(4), f"{tmp_path}/archives", **options), f"{tmp_path}/archives"


@pytest.mark.parametrize("k", [1, 2, 3, 7, 16, 33])
def test_loser_tree_merges(k):
    rng = random.Random(k)
    runs = [sorted(rng.choices("abcdefgh", k=rng.randrange(6))) for _ in range(k)]
    assert list(captures.LoserTree(runs)) == sorted(sum(runs, []))


def test_index_is_in_one_order_and_finds_each_record(spark, tmp_path):
    rng = random.Random(3)
    # one address makes up a third of all captures
    rows = [(i, "http://Hot.example.org/" if i % 3 == 0 else f"https://h{rng.randrange(40)}.example.com/{rng.randrange(9)}?q=ü", f"page {i}") for i in range(900)]
    runs, folder = archive(spark, tmp_path, rows, run_lines=50)
    index = captures.merge_index(runs, range_lines=100)
    got = [(r.url_key, r.captured_at) for r in index.orderBy("part", "place").collect()]
    assert got == sorted(got) and len(got) == 900
    assert index.select("part").distinct().count() > 3
    assert index.groupBy("part").count().agg({"count": "max"}).first()[0] < 400
    history = captures.read_captures(index.where("url_key = 'org,example,hot)/'"), folder).collect()
    assert {(r.page_id, r.url, bytes(r.payload).decode()) for r in history} == {r for r in rows if r[0] % 3 == 0}


def test_equal_payloads_are_revisits(spark, tmp_path):
    big, small = "ä" * 50, "x" * 99
    rows = [(5, "a://b/", big), (2, "a://c/", big), (9, None, big), (3, "a://b/", small), (4, "a://b/", small), (6, "a://b/", None), (7, "a://b/", ""),
            (8, "no url\r\nat all", "long " * 400_000), (None, "a://d/", big), (2, "a://c/", big)]
    runs, folder = archive(spark, tmp_path, rows)
    read = captures.read_captures(captures.merge_index(runs), folder)
    got = sorted((tuple(r) for r in captures.measured(read).collect()), key=str)
    text = lambda page, html: (page, len((html or "").encode()), warc.checksum((html or "").encode()))
    expected = [(*text(p, h), "revisit" if h == big and p in (5, 9) else "response", 2 if h == big and p in (5, 9) else None) for p, _, h in rows]
    assert got == sorted(expected, key=str)


def test_archives_are_plain_warc_files(spark, tmp_path):
    archive(spark, tmp_path, [(1, "http://a.example/x", "hello")])
    (file,) = (tmp_path / "archives").glob("*.warc.gz")
    head, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Date: 2024-05-06T07:08:09Z" in head
    assert block.endswith(b"\r\n\r\nhello\r\n\r\n")


def test_no_pages(spark, tmp_path):
    runs, folder = archive(spark, tmp_path, [])
    assert captures.measured(captures.read_captures(captures.merge_index(runs), folder)).collect() == []


def test_url_keys(spark):
    urls = {"HTTP://WWW.Example.ORG/A b?x=1#top": "org,example,www)/Ab?x=1", "example.org": "org,example)", None: ")", "": ")"}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.key for r in rows.select("url", captures.url_key(rows.url).alias("key")).collect()} == urls
