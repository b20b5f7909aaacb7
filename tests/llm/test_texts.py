"""Text operators on small made-up rows, against brute force, the tokenizer library or written-out results.

Every table holds a null, an empty and a repeated text, and an extra column named like an inner one.
"""

from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hirescope.llm import (bpe, disclosure, line_frequency, main_text, metric_tree, near_copies, queries, raking,
                           repeated_bytes, repeated_words, token_counts)

# Made-up words, so that texts share some passages and no others.
WORDS = ["bar", "bér", "lo", "mit", "ra", "so", "ta", "une", "vo", "wir", "Zug", "42", "x-y", "naïve", "..."]


def prose(seed: int, size: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=size))


SHARED = prose(1, 90)
TEXTS = [None, "", " \n\t ", "one", prose(2, 300), prose(2, 300), prose(3, 80) + " " + SHARED + " " + prose(4, 70),
         SHARED + "\n" + prose(5, 200), "ha " * 400, prose(6, 60) + " \x1c\x85 " + SHARED[:-3], prose(7, 5000), "é" * 900]


def table(spark, texts=TEXTS):
    rows = [(i, text, "en" if i % 3 else None, "big" if i % 2 else None, "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, spans string")


def rows(df):
    return {r.doc_id: r for r in df.collect()}


def covered(items, window):
    """Which items lie in a window that starts anywhere else too."""
    counts = Counter(tuple(x[i:i + window]) for x in items.values() for i in range(len(x) - window + 1))
    marks = {}
    for key, x in items.items():
        marks[key] = [False] * len(x)
        for i in range(len(x) - window + 1):
            if counts[tuple(x[i:i + window])] > 1:
                marks[key][i:i + window] = [True] * window
    return marks


@pytest.mark.parametrize("window", [1, 5, 35])
def test_repeated_words_equal_brute_force(spark, window):
    words = {i: (t or "").encode().split() for i, t in enumerate(TEXTS)}
    marks = covered(words, window)
    found = rows(repeated_words.remove_repeated_words(table(spark), window))
    assert len(found) == len(TEXTS)
    for i, r in found.items():
        kept = b" ".join(w for w, gone in zip(words[i], marks[i]) if not gone).decode()
        assert (r.n_words, r.n_removed, r.text) == (len(words[i]), sum(marks[i]), kept)


@pytest.mark.parametrize("window", [80, 400])
def test_repeated_bytes_equal_brute_force(spark, window):
    data = {i: (t or "").encode() for i, t in enumerate(TEXTS)}
    marks = covered(data, window)
    for i, r in rows(repeated_bytes.remove_repeated_bytes(table(spark), window)).items():
        runs = "".join(" x"[gone] for gone in marks[i]).split()
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data[i]), sum(marks[i]), len(runs))
        assert bytes(r.kept) == bytes(b for b, gone in zip(data[i], marks[i]) if not gone)


def test_near_copies_equal_brute_force(spark):
    base = prose(20, 400).split()
    near = [" ".join(base[:i * 9] + ["edit"] + base[i * 9 + 1:]) for i in range(40)]
    texts = TEXTS + near
    found = rows(near_copies.near_copies(table(spark, texts)))
    group = {i: i for i in found}
    for _ in found:
        for i in found:
            for j in found:
                if ((found[i].fingerprint ^ found[j].fingerprint) & (1 << 64) - 1).bit_count() <= 2:
                    group[i] = min(group[i], group[j])
        if all(found[i].component_id == group[i] for i in found):
            break
    assert {i: r.component_id for i, r in found.items()} == group
    assert found[0].fingerprint == found[1].fingerprint == found[2].fingerprint == 0
    kept = near_copies.keep_one_per_group(table(spark, texts))
    assert kept.columns == table(spark).columns and kept.count() == len(set(group.values()))


@pytest.mark.parametrize("max_bits", [1, 2])
@pytest.mark.parametrize("crowd", [1, 4, 64])
def test_fingerprint_links_equal_brute_force(spark, max_bits, crowd):
    """Random fingerprints with neighbours up to three bits away, and a crowd around zero."""
    draw = random.Random(7)
    numbers = {0, -1, *(1 << i for i in range(63)), *((1 << i) | (1 << 40) for i in range(0, 40, 3))}
    for _ in range(60):
        base = draw.getrandbits(64)
        for bits in (0, 1, 2, 3):
            near = base ^ sum(1 << i for i in draw.sample(range(64), bits))
            numbers.add(near - (1 << 64) if near >> 63 else near)
    links = near_copies.fingerprint_links(spark.createDataFrame([(n,) for n in numbers], "fingerprint long"), max_bits, crowd)

    def groups(pairs):
        group = {n: n for n in numbers}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                least = min(group[a], group[b])
                changed |= group[a] != group[b]
                group[a] = group[b] = least
        return group

    found = [tuple(r) for r in links.collect()]
    wanted = [(a, b) for a in numbers for b in numbers if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits]
    assert groups(found) == groups(wanted) and len(found) == len(set(found))


def test_documents_without_an_id_stay_once(spark):
    texts = {"with an id": prose(50, 200), "alone": prose(51, 200), "twice": prose(52, 200)}
    ids = [(1, "with an id"), (None, "with an id"), (None, "alone"), (None, "twice"), (None, "twice")]
    docs = spark.createDataFrame([(i, texts[name], name) for i, name in ids], "doc_id long, text string, name string")
    kept = near_copies.keep_one_per_group(docs).select("doc_id", "name").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, "with an id"), (None, "alone"), (None, "twice")]


def tokenizer_json(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


# Made-up strings with special tokens, odd white space, case rules and combining marks.
ODD = ["<|endoftext|>a <|endoftext|>", "ΣΑΣ İstanbul ǅ", "é̸ KÅ", "a  b\x1c c\x85", "it's WE'LL 12三 😀!!",
       "  lead", "trail   ", "\n\n x\r\n", "a" * 3000, "a\u088f's \u1c89B"]
# Letters, numbers and marks that different versions of Unicode know, each in a text of its own.
ODD += [f"a{chr(c)}b {chr(c)}'s 1{chr(c)}\u0323\u0301" for c in range(0x370, 0x32000, 61) if not 0xD800 <= c < 0xE000]


def test_encoding_equals_the_library(spark):
    library, texts = Tokenizer.from_str(tokenizer_json("word_bpe_49k.json")), TEXTS + ODD
    for i, r in rows(bpe.encode_texts(table(spark, texts), tokenizer_json("word_bpe_49k.json"))).items():
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids
        assert (list(np.frombuffer(r.ids, "<u4")), r.n_tokens) == (ids, len(ids))
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_counts_equal_the_library(spark):
    library, texts = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json")), TEXTS + ODD
    for i, r in rows(token_counts.count_tokens(table(spark, texts), tokenizer_json("byte_bpe_50k.json"))).items():
        n = len(library.encode(texts[i] or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[i] or "").encode()), n, n > 512)


def test_template_lines_reject_depleted_documents(spark):
    line = prose(30, 60)
    own = [prose(100 + i, 200) for i in range(30)]
    texts = [f"{line}\n{text}" for text in own] + [line + "\n" + prose(200 + i, 3) for i in range(5)] + ["\n".join([own[0]])] * 40 + TEXTS
    docs = table(spark, texts).withColumn("source", F.lit("host"))
    found = rows(line_frequency.check_quality(docs))
    assert all(found[i].kept and len(found[i].template_lines) == 1 for i in range(30))
    assert not any(found[i].kept or found[i].base_failed for i in range(30, 35))  # little but the template
    assert all(found[i].kept and not found[i].template_lines for i in range(35, 75))  # copies are no template
    assert found[75].base_failed and found[75].n_words == 0
    clean = rows(line_frequency.clean_documents(docs))
    assert clean[3].text == own[3] and clean[3].spans == "kept"
    assert line_frequency.text_shape("a b c\na b c\n\n#x| a b") == (9, 11, 2, 1, 6)


def test_documents_of_one_template_are_counted_apart(spark):
    template = "\n".join(prose(300 + i, 60) for i in range(10))
    docs = table(spark, [f"{template}\n{prose(400 + i, 30)}" for i in range(25)]).withColumn("source", F.lit("host"))
    assert all(len(r.template_lines) == 10 and not r.kept for r in rows(line_frequency.check_quality(docs)).values())


def test_personal_data_is_found_and_masked(spark):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.example, ip 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 and +49 (30) 123-4567."
    shown = disclosure.find_personal_data(table(spark, [text, None, "x@y.ex_z@y.ex"]).select("doc_id", "text"))
    spans = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in rows(shown).items()}
    assert spans[0] == [("email", 7, 20), ("ip", 39, 48), ("card", 55, 74), ("phone", 79, 96)]
    assert spans[1] == [] and spans[2] == [("email", 0, 6), ("email", 6, 13)]
    masked = rows(disclosure.sanitise(table(spark, [text, None, "plain"])))
    assert masked[0].text == "é mail [EMAIL], ip 10.0.0.256 or [IP]; card [CARD] and [PHONE]."
    assert (masked[1].text, masked[2].text, masked[2].spans) == (None, "plain", "kept")


def test_words_that_reveal_an_address_go(spark):
    """A made-up nickname stands only with one address; the other words stand everywhere."""
    texts = [f"call {w} Zorro now at z@m.example {i}" for i, w in enumerate(WORDS * 3)] + [f"call {w} now at noon" for w in WORDS * 20]
    texts = [t + "\nnote " + WORDS[i % 15] for i, t in enumerate(texts)]
    found = rows(disclosure.sanitise(table(spark, texts)))
    assert "Zorro" not in found[0].text and "[TERM]" in found[0].text and "call" in found[0].text
    assert found[60].text == texts[60]


def test_words_reveal_an_address_of_few_lines(spark):
    """A made-up name stands with its address in three lines; a copied line proves nothing."""
    texts = [f"{WORDS[i]} Zorro has z@m.example" for i in range(3)] + ["Once o@m.example"] * 30 + ["\n".join(["bar lo mit has"] * 5000)]
    found = rows(disclosure.sanitise(table(spark, texts)))
    assert [found[i].text for i in range(3)] == [f"{WORDS[i]} [TERM] has [EMAIL]" for i in range(3)]
    assert found[3].text == "Once [EMAIL]" and found[33].text == texts[33]


def test_words_that_look_like_the_address_go(spark):
    """A made-up name that its address is built from."""
    texts = [f"{w} Jane Doe, jane.doe@x.example" for w in WORDS[:4]] + ["\n".join(["bar lo mit has"] * 5000)]
    found = rows(disclosure.sanitise(table(spark, texts)))
    assert [found[i].text for i in range(4)] == [f"{w} [TERM] [TERM], [EMAIL]" for w in WORDS[:4]]


def test_mix_meets_the_targets(spark):
    docs = table(spark, [prose(i, 50) for i in range(600)])
    names = {"source": {"big": 0.3, "(none)": 0.7}, "lang": {"en": 0.5, "(none)": 0.5}, "topic": {"general": 1.0}}
    targets = spark.createDataFrame([(m, v, s) for m, shares in names.items() for v, s in shares.items()],
                                    "marginal string, value string, share double")
    mixed = raking.mix(docs, targets=targets)
    total = mixed.agg(F.sum(F.col("tokens") * F.col("probability"))).first()[0]
    for column in ("source", "lang"):
        for r in mixed.groupBy(column).agg(F.sum(F.col("tokens") * F.col("probability")).alias("n")).collect():
            assert r.n / total == pytest.approx(names[column][r[0] or "(none)"], abs=0.005)
    assert mixed.where("probability > 1.0000001").isEmpty()
    drawn = raking.sample(docs, targets=targets)
    assert drawn.columns == docs.columns and drawn.count() == pytest.approx(total / 50, rel=0.15)


def test_a_tiny_source_does_not_shrink_the_mix(spark):
    docs = table(spark, [prose(i, 50) for i in range(600)])
    tiny = spark.createDataFrame([(900, "two words", "xx", "tiny", "kept")], docs.schema)
    for part in (docs, docs.union(tiny)):
        mixed = raking.mix(part, size=0.6)
        drawn, total = mixed.agg(F.sum(F.col("tokens") * F.col("probability")), F.sum("tokens")).first()
        assert drawn / total == pytest.approx(0.6, abs=0.005)


def test_default_mix_flattens_the_shares(spark):
    docs = table(spark, [prose(i, 50) for i in range(600)]).withColumn("source", F.when(F.col("doc_id") % 5 > 0, "big").otherwise("small"))
    mixed = raking.mix(docs).groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("n"))
    drawn = {r.source: r.n for r in mixed.collect()}
    assert drawn["big"] / sum(drawn.values()) < 0.7  # of 0.8


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>if (a<b) "</p>"</script></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice"><p>We use cookies on this site.</p></div><article><h1>Fish &amp; chips</h1><p>Short.
      <p>A  long&nbsp;<b>par</b>agraph<br>here.</article><section id="comments"><p>Nice article!</p></section>
      <aside>More</aside><footer>&copy; me</footer>"""
    assert main_text.main_text(page) == "Fish & chips\nShort.\nA long paragraph here."
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p") == ""


def test_names_of_wrappers_do_not_hide_the_main_text():
    said = "Ten words of main text stand in this one block."
    for names in ('class="site-content right-sidebar"', 'class="layout no-sidebar"', 'id="side-effects"', 'class="widget"'):
        assert main_text.main_text(f"<div {names}><article><h1>Fish</h1><p>{said}</article></div>") == f"Fish\n{said}"
    page = f'<article><div class="entry-header"><h1>Fish</h1></div><section id="side-effects"><p>{said}</section></article>'
    assert main_text.main_text(page) == f"Fish\n{said}"
    assert main_text.main_text(f'<section id="comments"><article class="comment-body"><p>{said}</article></section>') == ""


def test_largest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", 150)
    monkeypatch.setattr(metric_tree, "QUERY_ROWS", 20)
    values = np.random.default_rng(5).integers(-40, 40, (400, 6)).astype(float)
    values[100:180] = values[100]  # one vector many times
    vectors = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [1.0])]
    df = spark.createDataFrame(vectors, "vec_id long, vector array<double>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in metric_tree.largest_products(df, df.where("vec_id % 10 = 0")).collect()}
    scores = values @ values.T
    want = {(q, k + 1): (i, -s) for q in range(0, 400, 10)
            for k, (s, i) in enumerate(sorted((-scores[q, i], i) for i in range(400) if i != q)[:5])}
    assert got == want


def test_vectors_that_are_not_finite_take_no_part(spark, scratch):
    odd = [float("nan"), float("inf"), float("-inf"), None]
    vectors = [(i, [1.0, i / 256]) for i in range(8)] + [(10 + i, [x, 1.0]) for i, x in enumerate(odd)] + [(50, [float("inf"), 1.0])]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    found = queries.nearest_vectors(spark, scratch).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(0, i, i, 256 * 256) for i in range(1, 6)]


def test_empty_tables(spark):
    none, word, byte = table(spark).limit(0), tokenizer_json("word_bpe_49k.json"), tokenizer_json("byte_bpe_50k.json")
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    results = [repeated_words.remove_repeated_words(none), repeated_bytes.remove_repeated_bytes(none), near_copies.near_copies(none),
               bpe.encode_texts(none, word), token_counts.count_tokens(none, byte), line_frequency.clean_documents(none),
               disclosure.sanitise(none), raking.sample(none), metric_tree.largest_products(vectors, vectors)]
    assert all(result.isEmpty() for result in results)
