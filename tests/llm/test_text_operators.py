"""Text operators on small tables built here, with odd rows, against brute force. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from tillroll.llm import decontaminate, packing, quality_votes, sharding, simhash, toxicity, wavelet
from tillroll.llm.components import connected_components
from tillroll.llm.tokens import TOKENIZER_FILE, TextEncoder

DOCS = "doc_id bigint, text string"
ODD = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "one two"), (6, "é " * 3000), (6, "é " * 3000), (None, "no id"), (9, "a\0b <|endoftext|> ...")]


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _ids(tokenizer, text, end):
    found = Tokenizer.from_file(tokenizer).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], "<u4")


def test_encoder_gives_the_ids_of_whole_texts(tokenizer):
    plain, encoder, rng = Tokenizer.from_file(tokenizer), TextEncoder(tokenizer), random.Random(1)
    parts = [" ", "  ", "\n", "\t", "a", "Be", "é", "'s", "12", "!", ".", ",", "...", "\0", "\x85", "\xa0", "<|endoftext|>", "日本", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    want = [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want


def test_encoder_agrees_on_every_letter(tokenizer):
    plain, encoder = Tokenizer.from_file(tokenizer), TextEncoder(tokenizer)
    texts = [f"be{c}a {c}.\n{c}b" for c in map(chr, range(0x110000)) if c.isalpha()]
    want = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch_fast(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (300, 301), (301, 300)]
    found = {}
    for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect():
        found.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, found.values())) == [list(range(51)), list(range(100, 140)), [300, 301]]
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=400)) for _ in range(12)]
    rows = ODD + [(100 + i, t if i % 3 else t + " new") for i, t in enumerate(base * 3)]
    prints = [(d, _fingerprint(t)) for d, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j, (_, q) in enumerate(prints) if (p ^ q).bit_count() <= 3) for _, p in prints]
    first = {g: min((d for (d, _), h in zip(prints, group) if h == g and d is not None), default=None) for g in set(group)}
    want = sorted(((str(d), f"{p:016x}", first[g]) for (d, p), g in zip(prints, group)), key=str)
    df = spark.createDataFrame([(*r, "x") for r in rows], DOCS + ", fingerprint string")
    assert sorted(((str(r[0]), r[1], r[2]) for r in simhash.duplicate_groups(df).collect()), key=str) == want
    kept = simhash.drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(first[g]) for g in set(group))
    assert simhash.duplicate_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("bits, most", [(0, 9), (1, 1000), (3, 1000), (3, 9), (6, 9)])
def test_trie_join_finds_every_link(spark, bits, most):
    rng = np.random.default_rng(bits)
    codes = {int(x) for x in rng.integers(0, 2**63, 60)} | {0xABCD << 48 | int(x) for x in rng.integers(0, 2**48, 60)}
    codes |= {c ^ sum(1 << int(b) for b in rng.permutation(64)[:bits]) for c in list(codes) for _ in range(3)} | {0, 2**64 - 1}
    codes = np.array(sorted(codes), np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes) <= bits
    group = np.arange(len(codes))
    for _ in codes:
        group = np.where(near, group, len(codes)).min(axis=1)
    df = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint bigint")
    roots = {r.node: r.root for r in connected_components(simhash.fingerprint_links(df, bits, most)).collect()}
    found = [roots.get(int(c), int(c)) for c in codes.view(np.int64)]
    assert len(set(zip(found, group.tolist()))) == len(set(found)) == len(set(group.tolist()))


def test_packing_loses_no_token(spark, tokenizer):
    df = spark.createDataFrame([(*r, 0) for r in ODD], DOCS + ", length int").repartition(3)
    pieces = packing.pack(df, tokenizer, length=64).cache()
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in rows:
        assert (r.sequence_id * 64 + r.offset, len(r.ids)) == (place, 4 * r.length)
        place += r.length
    packed = b"".join(r.ids for r in rows)
    want = sorted(_ids(tokenizer, t, 0).tobytes() for _, t in ODD)
    starts = [sum(q.length for q in rows[:i]) for i, r in enumerate(rows) if r.start == 0]
    assert sorted(packed[4 * a : 4 * b] for a, b in zip(starts, [*starts[1:], place])) == want
    whole = packing.sequences(pieces, length=64).orderBy("sequence_id").collect()
    assert b"".join(r.ids for r in whole)[: 4 * place] == packed and all(len(r.ids) == 256 for r in whole)
    assert packing.pack(df.limit(0), tokenizer).count() == 0


def test_wavelet_matrix_against_a_list():
    rng = np.random.default_rng(5)
    for n, top in ((0, 1), (1, 1), (700, 1), (3000, 9), (5000, 60_000)):
        ids = rng.integers(0, top, n).astype("<u4")
        matrix = wavelet.WaveletMatrix.build(ids)
        assert (matrix.decode() == ids).all()
        for i in rng.integers(0, n, 20) if n else ():
            token, before = int(ids[i]), int((ids[:i] == ids[i]).sum())
            assert (matrix.access(int(i)), matrix.rank(token, int(i)), matrix.select(token, before)) == (token, before, i)
        assert matrix.rank(top + 5, n) == 0 and matrix.select(top + 5, 0) == -1


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    df = spark.createDataFrame(ODD, DOCS).repartition(4)
    wavelet.write_token_files(df, str(tmp_path / "files"), tokenizer, shard_tokens=50)
    rows = sorted(wavelet.document_index(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    want = [(d, _ids(tokenizer, t, 2)) for d, t in sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))]
    starts = np.cumsum([0] + [len(x) for _, x in want]).tolist()
    assert [tuple(r) for r in rows] == [(d, s, len(x), zlib.crc32(x.tobytes())) for (d, x), s in zip(want, starts)]
    wavelet.write_token_files(df.limit(0), str(tmp_path / "none"), tokenizer)
    assert wavelet.document_index(spark, str(tmp_path / "none")).count() == 0


def test_shards_are_contiguous_and_even(spark, tmp_path):
    rows = ODD + [(10 + i, "x" * (i % 37)) for i in range(400)]
    df = spark.createDataFrame([(*r, 1) for r in rows], DOCS + ", shard int")
    found = sorted(sharding.assign_shards(df, 5).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id or 0 for r in found] == sorted(d or 0 for d, _ in rows)
    by = {}
    for r in found:
        by.setdefault(r.shard, []).append(r)
    assert all([r.slot for r in part] == list(range(len(part))) for part in by.values())
    assert sum(r.size for r in found) == sum(len((t or "").encode()) + 1 for _, t in rows)
    even = spark.createDataFrame([(i, "x" * (i % 37)) for i in range(400)], DOCS)
    sizes = [r[0] for r in sharding.assign_shards(even, 5).groupBy("shard").agg({"size": "sum"}).select("sum(size)").collect()]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 2 * 37
    sharding.write_shards(df, str(tmp_path / "shards"), 5)
    assert spark.read.parquet(str(tmp_path / "shards")).count() == len(rows)
    assert sharding.assign_shards(df.limit(0)).count() == 0


def test_leaks_are_found_in_edited_copies_and_nowhere_else(spark):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(3000)] + ["the", "of", "and"] * 300
    text = lambda n: rng.choices(vocabulary, k=n)
    items = [text(40) for _ in range(6)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(items[1])]
    edited.insert(20, "added")
    rows = [(i, " ".join(text(300))) for i in range(60)] + ODD
    rows += [(100, " ".join(text(50) + items[0] + text(50)).upper()), (101, ", ".join(text(30) + edited + text(9)))]
    rows += [(200 + i, " ".join(text(5) + items[2])) for i in range(40)]  # copied so often that its words are common
    bench = [(i, " ".join(t)) for i, t in enumerate(items)] + [(50, None), (51, ""), (52, "the of")]
    docs, benchmark = spark.createDataFrame(rows, DOCS), spark.createDataFrame(bench, "item_id bigint, text string")
    found = decontaminate.benchmark_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100, 0), (101, 1)] + [(200 + i, 2) for i in range(40)]
    exact = next(r for r in found if r.doc_id == 100)
    assert (exact.score, exact.first_word, exact.last_word) == (1.0, 50, 90)
    assert decontaminate.drop_leaks(docs, benchmark).count() == len(rows) - 42
    assert decontaminate.drop_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert decontaminate.benchmark_leaks(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("every", [4, 5])
def test_leaks_are_found_when_most_word_sequences_are_broken(spark, every):
    rng = random.Random(every)
    items = [[f"w{rng.randrange(3000)}" for _ in range(40)] for _ in range(5)]
    edited = [[w if i % every else "changed" for i, w in enumerate(t)] for t in items]
    rows = [(i, " ".join(["before"] * 30 + t + ["after"] * 30)) for i, t in enumerate(edited)]
    rows += [(10 + i, " ".join(t)) for i, t in enumerate(items)]  # exact copies elsewhere
    docs = spark.createDataFrame(rows, DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = decontaminate.benchmark_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((d + i, i) for i in range(5) for d in (0, 10))


def test_excerpts_of_long_items_are_leaks(spark):
    rng = random.Random(8)
    item = [f"w{rng.randrange(3000)}" for _ in range(500)]
    rows = [(n, " ".join(["before"] * 20 + item[103 : 103 + n] + ["after"] * 20)) for n in (20, 60, 290, 397)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert sorted((r.doc_id, r.score, r.first_word, r.last_word) for r in found) == [(n, n / 500, 20, 20 + n) for n in (60, 290, 397)]


def test_alignment_against_the_textbook_recurrence():
    rng = np.random.default_rng(2)
    for _ in range(40):
        a, b = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 15))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                h[i, j] = max(0, h[i - 1, j - 1] + (2 if x == y else -1), h[i - 1, j] - 1, h[i, j - 1] - 1)
        assert decontaminate.align(a, b)[0] == h.max()


def test_classifiers_learn_held_out_labels(spark):
    rng = random.Random(11)
    words = [a + b for a in "bcdfglmnprst" for b in ("ala", "eno", "iro", "ulo")]
    sentence = lambda: " ".join(rng.choices(words, k=rng.randrange(20, 60)))
    docs, labels = [], []
    for i in range(600):
        toxic, bad = i % 7 == 0, i % 5 == 0
        text = sentence() + (" zrok" if toxic else "")  # stands for an insult
        docs.append((i, text.replace(" ", "!! ") if bad else text))
        labels.append((i, int(not bad), int(toxic)))
    df = spark.createDataFrame(docs + [(1000, None), (1001, ""), (None, "bala")], DOCS)
    known = spark.createDataFrame(labels[:400], "doc_id bigint, quality int, toxic int")
    good = {r.doc_id for r in quality_votes.keep_good(df, known).collect()}
    clean = {r.doc_id for r in toxicity.drop_toxic(df, known).collect()}
    assert {i for i, q, _ in labels[400:] if q} == {i for i in good if i is not None and 400 <= i < 600}
    assert {i for i, _, t in labels[400:] if not t} == {i for i in clean if i is not None and 400 <= i < 600}
    assert {1000, 1001} <= clean
    for none in (df.limit(0), df):
        assert toxicity.drop_toxic(none, known.limit(0)).count() == none.count()
        assert quality_votes.keep_good(none, known.limit(0)).count() == none.count()


def test_toxicity_is_learnt_when_one_toxic_text_fills_a_third_of_the_rows(spark):
    rng = random.Random(12)
    words = [a + b for a in "bcdfglmnprst" for b in ("ala", "eno", "iro", "ulo")]
    copied = "zrok vuhe xamo"  # these stand for insults
    docs, toxic = [], []
    for i in range(900):
        toxic.append(i % 3 == 0 or i % 7 == 0)
        text = " ".join(rng.choices(words, k=rng.randrange(20, 60)))
        docs.append((i, copied if i % 3 == 0 else text + " qarg" if toxic[i] else text))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic[:600])], "doc_id bigint, toxic int")
    clean = {r.doc_id for r in toxicity.drop_toxic(spark.createDataFrame(docs, DOCS), labels).collect()}
    assert clean == {i for i, t in enumerate(toxic) if not t}
