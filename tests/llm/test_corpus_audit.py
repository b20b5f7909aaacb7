"""Hard negatives, shards and source divergence on small made-up rows, against brute force."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.llm import hard_negatives, queries, shards, source_divergence

VECTORS = "vec_id long, label int, vector array<long>, score string, positives int"


@pytest.mark.parametrize("size", [3, 300, 2 ** 33])
def test_packed_products_are_exact(size):
    draw = np.random.default_rng(size)
    for items in (1, 2, 7, 64):
        a, b = draw.integers(-size, size, (5, 9)), draw.integers(-size, size, (items, 9))
        exact = a.astype(object) @ b.astype(object).T
        if abs(exact).max() < 2 ** 63:
            assert (hard_negatives.products(a, b) == exact).all()
    assert hard_negatives.products(np.zeros((2, 3), int), np.zeros((4, 3), int)).tolist() == [[0] * 4] * 2


def vectors(count: int) -> list[tuple]:
    """Made-up vectors with ties, copies, nulls and a label that holds half of all rows."""
    draw = random.Random(count)
    out = [(i, draw.choice([0, 0, 0, 1, 2]), [draw.randint(-3, 6) for _ in range(4)], "x", i) for i in range(count)]
    return out + [(count, None, [1, 2, 3, 4], "x", 0), (count + 1, 1, None, "x", 0), (count + 2, 1, [1, None, 3, 4], "x", 0),
                  (None, 1, [9, 9, 9, 9], "x", 0), (count + 3, 1, [], "x", 0), out[5], out[5]]


def mined(rows, anchors, positives, negatives):
    """Hard negatives by scoring all pairs."""
    usable = {r[0]: r for r in rows if None not in r[:3] and r[2] and None not in r[2]}
    out = set()
    for a in anchors:
        if a in usable:
            ranked = sorted((-sum(x * y for x, y in zip(usable[a][2], v[2])), i) for i, v in usable.items() if i != a)
            same = [r for r in ranked if usable[r[1]][1] == usable[a][1]]
            for score, positive in same[:positives]:
                near = [r for r in ranked if usable[r[1]][1] != usable[a][1] and -80 * score <= -100 * r[0] <= -100 * score]
                out |= {(a, positive, k + 1, i, -score, -s) for k, (s, i) in enumerate(near[:negatives])}
    return out


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ITEM_ROWS", 40)  # so that several blocks meet
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    rows = vectors(120)
    table = spark.createDataFrame(rows, VECTORS)
    found = hard_negatives.mine_hard_negatives(table, table.where("vec_id % 4 = 0"), positives=3, negatives=4)
    expected = mined(rows, range(0, 124, 4), 3, 4)
    assert Counter(map(tuple, found.collect())) == Counter(expected) and len(expected) > 100
    assert not hard_negatives.mine_hard_negatives(table.limit(0), table.limit(0)).collect()


def test_hard_negatives_round_down_and_skip_what_is_not_finite(spark):
    rows = [(0, 1, [0.5, 0.999]), (1, 1, [0.5, 1.0]), (2, 2, [0.5, 0.99]), (3, 2, [float("nan"), 9.0]),
            (4, 2, [float("inf"), 9.0]), (5, 2, [-0.001, 1.1]), (6, 2, None)]
    found = queries.hard_negatives_of(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>"))
    # The anchor is (128, 255); the others are (128, 256), (128, 253) and (-1, 281).
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [
        (0, 1, 1, 2, 128 * 128 + 255 * 256, 128 * 128 + 255 * 253), (0, 1, 2, 5, 81664, 255 * 281 - 128)]


@pytest.mark.parametrize("count", [1, 2, 3, 40, 1000, 4097])
def test_shuffles_are_permutations_that_can_be_undone(count):
    numbers = np.arange(count)
    places = shards.permuted(numbers, count, seed=3)
    assert sorted(places) == list(numbers)
    assert (shards.permuted(places, count, seed=3, back=True) == numbers).all()
    if count >= 40:
        assert (places != shards.permuted(numbers, count, seed=4)).any() and (places != numbers).any()


def test_shards_are_even_and_their_rows_can_be_computed(spark, scratch):
    rows = [(i, f"text {i}", "kept", 7) for i in range(205)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _pid string, shard int")
    dealt = shards.deal_into_shards(docs, shards=8, seed=1)
    found = {r.doc_id: r for r in dealt.collect()}
    assert dealt.columns == ["doc_id", "text", "_pid", "shard", "slot"] and len(found) == 205
    assert all((r.text, r["_pid"]) == rows[i][1:3] for i, r in found.items())
    slots = defaultdict(list)
    for r in found.values():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values())) == [25] * 3 + [26] * 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for i, r in found.items():  # row numbers equal the ids here
        assert shards.rows_in(r.shard, [r.slot], 205, 8, seed=1).tolist() == [i]
    again = shards.deal_into_shards(docs.repartition(5, "text"), shards=8, seed=1)
    assert {r.doc_id: (r.shard, r.slot) for r in again.collect()} == {i: (r.shard, r.slot) for i, r in found.items()}
    shards.write_shards(dealt, f"{scratch}/shards")
    assert spark.read.parquet(f"{scratch}/shards").count() == 205


def test_shards_keep_null_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, None), (None, "a"), (1, "b"), (1, "b"), (1, None)], "doc_id long, text string")
    dealt = shards.deal_into_shards(docs, shards=2).collect()
    assert Counter((r.doc_id, r.text) for r in dealt) == Counter(map(tuple, docs.collect()))
    assert len({(r.shard, r.slot) for r in dealt}) == 5
    assert not shards.deal_into_shards(docs.limit(0), shards=2).collect()


def test_document_shards_give_size_and_checksum(spark, scratch):
    texts = [None, "", "héé"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    for r in queries.document_shards(spark, scratch).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 16, zlib.crc32(data), "rows", None)


def divergence(docs, least, top):
    """The audit with one share for every term, source and language."""
    letters = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({c: c.lower() for c in map(chr, range(65, 91))})
    documents, uses = Counter(), defaultdict(Counter)
    for text, lang, source in ([v or "" for v in row] for row in docs):
        found = Counter(letters.findall(text.translate(lower)))
        documents.update((lang, term) for term in found)
        uses[lang, source].update(found)
        uses[lang, None].update(found)
    out = set()
    for lang in {lang for lang, _ in uses}:
        kept = [term for (its, term), n in documents.items() if its == lang and n >= least]

        def shares(source):
            total = sum(uses[lang, source][term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10 ** 9 * (uses[lang, source][term] + 2) // total for term in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        usual, own = shares(None), {s: shares(s) for its, s in list(uses) if its == lang and s is not None}
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other.encode(), other) for other, q in own.items() if other != source]
            terms = [(-apart(p[t], usual[t]), t.encode(), t) for t in kept if uses[lang, source][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, k + 1) for k, (value, _, item) in enumerate(found)}
    return out


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "WORDS_AT_ONCE", 500)
    monkeypatch.setattr(source_divergence, "PLACES_AT_ONCE", 50)
    draw = random.Random(5)
    words = ["Bär", "bär", "ÄRA", "lo", "LO", "mit", "ra", "so", "ta", "x1y", "zug", "né", "ш", "the", "of"]
    docs = [(" ".join(draw.choices(words[i % 4:], k=draw.randint(0, 40))), draw.choice(["en", "en", "de", None]),
             draw.choice("aaaaabcdé"), "kept") for i in range(300)]
    docs += [(None, "en", "a", ""), ("", "fr", "a", ""), ("rare", "fr", "b", ""), ("lo, lo\x00lo", "en", None, "")] + docs[:3]
    table = spark.createDataFrame(docs, "text string, lang string, source string, value string")
    for least, top in ((10, 3), (1, 10)):
        found = source_divergence.source_divergence(table, least, top).collect()
        assert Counter(map(tuple, found)) == Counter(divergence([d[:3] for d in docs], least, top))
    assert not source_divergence.source_divergence(table.where(F.lit(False))).collect()
