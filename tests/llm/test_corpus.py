"""Corpus operators against brute force on small texts, odd rows included. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharelens.llm import (
    chunk_dedup, decontaminate, jaccard_join, language_id, main_text, mixing, phrase_fingerprint, suffix_dedup, token_counts, toxicity,
)
from sharelens.llm.rows import join_counted, split_by_keys

WORDS = [a + b for a in "ba de ki lo mu na po ru sa te".split() for b in "fin gor hal jem kos lun mir".split()]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    shared, long = prose(1, 90), prose(2, 200)
    texts = [
        long, long, long.replace(" ", "  ", 1), prose(3, 40) + " " + shared, shared + " " + prose(4, 60), "x" * 900,
        "ä" * 300, prose(5, 3), prose(5, 3), "", None, "!!!", prose(2, 200).replace("bafin", "tekos"),
    ]
    rows = [(i, t, "kept", i) for i, t in enumerate(texts)] + [(0, long, "kept", 0), (None, prose(6, 30), None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, document string, start int")


def covered(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = {k for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for k in range(i, i + length)}
        kept.append(bytes(b for k, b in enumerate(t) if k not in gone))
    return kept


def test_repeated_strings_are_those_of_brute_force(docs):
    rows = suffix_dedup.remove_repeated_strings(docs).collect()
    texts = [(r.text or "").encode() for r in rows]
    assert [bytes(r.kept) for r in rows] == covered(texts, 400)
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows) and len(rows) == docs.count()


def test_one_copy_of_a_repeated_passage_stays(docs):
    rows = {(r.doc_id, r.text): r for r in chunk_dedup.remove_repeated_passages(docs).collect()}
    removed = {k[0]: r.n_removed for k, r in rows.items()}
    assert removed[0] == 0 and removed[1] == rows[1, rows[1, next(t for i, t in rows if i == 1)].text].n_bytes
    assert removed[3] == 0 and removed[4] > 400 and removed[7] == removed[8] == 0


def test_insertions_move_cuts_only_near_them():
    text = np.frombuffer(prose(7, 400).encode(), np.uint8)
    longer = np.insert(text, 500, 33)
    cuts = set(chunk_dedup.chunk_cuts(text, 5, 16, 512))
    assert len(cuts & {c - 1 for c in chunk_dedup.chunk_cuts(longer, 5, 16, 512)}) > 0.7 * len(cuts)


def test_similar_documents_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()

    def grams(text):
        w = text.split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    def like(a, b):
        x, y = grams((a or "").replace("!", "")), grams((b or "").replace("!", ""))
        return (a or "") == (b or "") or (bool(x and y) and len(x & y) >= 0.8 * len(x | y))

    links = sorted((str(r.doc_id), sum(like(r.text, s.text) for s in rows) - 1) for r in rows)
    got = jaccard_join.similar_documents(docs).collect()
    assert sorted((str(r.doc_id), r.links) for r in got) == links
    assert {r.class_id for r in got if r.doc_id in (0, 1, 2)} == {0}


def test_edited_benchmark_passages_are_found(spark):
    item = prose(8, 40)
    edited = item.split()
    edited[7], edited[20] = "other", "words"
    docs = spark.createDataFrame(
        [(1, prose(9, 50) + " " + item.upper()), (2, " ".join(edited)), (3, prose(10, 80)), (4, None), (5, "")], "doc_id long, text string"
    )
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    leaks = {r.doc_id: r.score for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert leaks == {1: 1.0, 2: pytest.approx(0.9)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {3, 4, 5}
    assert decontaminate.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_an_edited_benchmark_passage_is_found_beside_exact_copies(spark):
    item = prose(13, 40)
    edited = item.split()
    edited[3:34:6] = ["changed"] * 6
    docs = spark.createDataFrame([(1, item), (2, prose(14, 30) + " " + " ".join(edited)), (3, item + " end")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    leaks = {r.doc_id: r.score for r in decontaminate.benchmark_leaks(docs, benchmark).collect()}
    assert leaks == {1: 1.0, 2: pytest.approx(0.7), 3: 1.0}


def test_mix_meets_water_filled_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 10)] * 5 + [("b", 40)] * 20 + [(None, 30)] * 9 + [("empty", 0)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 1.0)], "source string, weight double")
    got = mixing.mix_sources(docs, weights).toPandas()
    by = got.fillna({"source": "null"}).groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    # 1680 words to share: "a" stops at 100; 2 : 1 of the rest is 1053 and 527.
    assert by.target.round(2).to_dict() == {"a": 100.0, "b": 1053.33, "null": 526.67, "empty": 0.0}
    assert (by.taken - by.target).abs().max() <= 1 and (got.taken <= 2 * got["size"]).all()


def test_mixed_texts_repeat_whole_and_in_part(spark):
    docs = spark.createDataFrame([(1, " a b\tc ", 3, 5), (2, "d", 1, 0)], "doc_id long, text string, size long, taken long")
    assert [r.text for r in mixing.mixed_texts(docs).orderBy("repetition").collect()] == [" a b\tc ", " a b"]


def test_main_text_leaves_side_elements_out():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
        "<p>One  <b>two</b><br>three<aside>aside</aside><p>x</article><div id=comments><div>me</div>too</div><footer>&copy;</footer></body>"
    )
    assert main_text.main_text(page) == "A & B One two three x"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>a</nav>") == ""


def test_main_text_surges_above_plain_menus_and_notices():
    words = [prose(i, 30) for i in range(20, 23)]
    article = f"<h1>Head</h1><p>{words[0]}<p>Short.<p>{words[1]} <a href=x>more</a><p>{words[2]}</p><p>End."
    text = f"Head {words[0]} Short. {words[1]} more {words[2]} End."
    menu = "<ul>" + "".join(f"<li><a href=/{w}>{w}</a>" for w in WORDS[:8]) + "</ul>"
    around = f"<div>Prices in euros</div>{menu}<div>We set cookies</div>", f"<div>All rights reserved</div><div>{menu}</div>"
    for page in (
        f"<div>{article}</div>", f"<article>{article}</article>", f"<div class='layout has-sidebar'><div>{article}</div></div>",
        f"<div class='page social'><nav>x</nav><div>{article}</div><div class=sidebar>Side</div></div>",
    ):
        assert main_text.main_text(f"<body>{around[0]}{page}{around[1]}</body>") == text, page
        assert main_text.main_text(f"<body><form action=/>{around[0]}{page}{around[1]}</form></body>") == text, page
    assert main_text.main_text(f"<form><div class=social-page><article>{article}</article></div></form>") == text
    assert main_text.main_text(f"<main><h1>Hi</h1><p>Short.</main><div class=ad>{words[0]}</div>") == "Hi Short."
    assert main_text.main_text("<div>" * 5000 + article) == text
    comments = f"<div id=comments><p>{prose(23, 300)}</p></div>"
    assert main_text.main_text(f"<body><div>{article}</div>{comments}</body>") == text
    blocks = "".join(f"<div>{w}</div>" for w in ["Start.", *words, "Stop."])
    assert main_text.main_text(f"<body>{menu}<div>{blocks}</div></body>") == " ".join(["Start.", *words, "Stop."])


def test_tokens_of_sections_add_up():
    assert token_counts.section_tokens(np.array([3, 4, 2, 1]), np.array([0, 5, 10])).tolist() == [2, 2]
    assert token_counts.section_tokens(np.array([9, 1]), np.array([0, 2, 8, 10])).tolist() == [0, 1, 1]


def test_fingerprints_of_equal_and_edited_texts():
    text = prose(11, 300)
    a, b, c, d, e = phrase_fingerprint.fingerprint_texts([text, text, text[:1000] + prose(12, 150), None, ""])
    assert a == b != c and d == e == ""
    assert sum(a[i : i + 4] == c[i : i + 4] for i in range(0, 256, 4)) > 10


def test_network_learns_two_alphabets(spark):
    texts = [prose(i, 60) for i in range(150)] + [prose(i, 60).translate(str.maketrans("aeiou", "xyzwq")) for i in range(40)]
    net = language_id.train(texts, ["one"] * 150 + ["two"] * 150)
    docs = spark.createDataFrame([(prose(99, 2000),), (None,), ("12 !",), ("",)], "text string")
    told = [r.told for r in docs.select(language_id.language_of(net, "text").alias("told")).collect()]
    assert told[0].lang == "one" and told[0].score > 0.9 and [(t.lang, t.score) for t in told[1:]] == [("und", 0.0)] * 3


def test_automaton_finds_terms_within_one_edit():
    automaton = toxicity.TermAutomaton({"rotter": 1.0, "oaf": 1.0, "scoun*": 1.0})
    def near(a, b):
        edits = {b[:i] + b[i + 1 :] for i in range(len(b))} | {b[:i] + x + b[i + j :] for i in range(len(b) + 1) for j in (0, 1) for x in "abcorstz"}
        return a in edits
    for word in ("rotter", "roter", "rottter", "rotzer", "otter", "rotterz", "rtoter", "oaf", "oat", "scoundrel", "scorn"):
        want = word in ("oaf", "scoundrel") or near(word, "rotter")
        assert (automaton.match(word) is not None) == want, word


def test_toxicity_tells_quotation_from_abuse():
    texts = [prose(i, 40) + (" you rotter " if i % 4 == 0 else " ") + prose(i + 500, 20) for i in range(200)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(200)])
    assert model.score("you rotter") > 0.5 and model.score("you roter") > 0.5
    assert model.score('they wrote "rotter" there') < model.score("you rotter") and model.score("") < 0.5


def test_misspelled_terms_in_training_texts_keep_the_term_open_to_edits():
    # Made-up insults; one toxic text holds only a misspelled form and one an inflected form.
    forms = ["blunderer"] * 53 + ["blundrer", "blunderers"]
    texts = [prose(i, 40) + (f" you {forms[i // 4]} " if i % 4 == 0 else " ") + prose(i + 500, 20) for i in range(220)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(220)])
    assert model.match("blunderer") == ("blunderer", 0) and model.match("blunderers")[1] == 0
    assert model.match("bunderer") == ("blunderer", 1) and model.score("bunderer you") > 0.5
    assert model.match("blundell") is None


def test_shuffled_join_equals_a_plain_join(spark):
    left = spark.range(3000).selectExpr("if(id % 50 = 0, null, id % 1700) as k", "id as v")
    right = spark.range(0, 9000, 3).selectExpr("id as k", "id * 2 as w")
    for how in ("inner", "left"):
        got, plain = join_counted(left, right, "k", how, limit=0), left.join(right, "k", how)
        assert got.columns == plain.columns and got.count() == plain.count()
        assert got.exceptAll(plain).count() == 0
    partnered, alone = split_by_keys(left, right, "k")
    assert partnered.count() < 1100 and partnered.count() + alone.count() == 3000


@pytest.mark.parametrize(("rate", "least"), [(0.05, 1.0), (0.1, 0.97), (0.15, 0.9)])
def test_most_edited_copies_of_benchmark_items_are_found(spark, rate, least):
    rng = random.Random(8)
    items = [prose(1000 + i, 40) for i in range(150)]
    copies = [" ".join("changed" if rng.random() < rate else w for w in item.split()) for item in items]
    docs = spark.createDataFrame([(i, f"{prose(2000 + i, 30)} {c} {prose(3000 + i, 30)}") for i, c in enumerate(copies)], "doc_id long, text string")
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sum(r.doc_id == r.item_id for r in found) >= least * len(items)
    assert all(r.doc_id == r.item_id for r in found)


def test_a_text_that_repeats_one_word_takes_little_memory():
    import tracemalloc

    import pyarrow as pa

    def peak(words: int) -> int:
        item = next(decontaminate._items(iter([pa.record_batch({"item": [1], "words": ["ba " * 199 + "ba"]})])))
        find = decontaminate._find(pa.Table.from_batches([item]), 5, 0.5)
        tracemalloc.start()
        found = [b.to_pylist() for b in find(iter([pa.record_batch({"document": [5], "words": ["ba " * words + "ba"]})]))]
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert found == [[{"document": 5, "item": 1, "score": 1.0}]]
        return size

    assert peak(100_000) < 60_000_000


LONG = "words of the article itself " * 9


@pytest.mark.parametrize(("block", "kept"), [
    ("<p class='share-price'>The share price fell.</p>", "The share price fell. "),
    ('<div class="related-work">Others did so too.</div>', "Others did so too. "),
    ("<div class='banner-year'>A banner year.</div>", "A banner year. "),
    ("<p data-x=it's>It isn't over yet.</p>", "It isn't over yet. "),
    ('<p title="open>Plain text.</p>', "Plain text. "),
    ("<div class='ad-slot'>Buy now</div><section class='x comments'>I disagree</section>", ""),
])
def test_an_article_keeps_its_own_blocks(block, kept):
    # Made-up pages, some with broken markup on purpose.
    notice = "We have changed our terms of use and ask you to read them now. " * 3
    page = f"<body><div>{notice}</div><article><p>{LONG}</p>{block}<p>{LONG}</p></article></body>"
    assert main_text.main_text(page) == f"{LONG}{kept}{LONG}".strip()


def test_mix_keeps_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", 5, "x", 9.0, "y"), (2, None, 3, "z", 1.0, "w")], "doc_id long, source string, size long, _share string, target double, weight string")
    weights = spark.createDataFrame([("a", 2.0), (None, 1.0)], "source string, weight double")
    got = mixing.mix_sources(docs, weights).toPandas().sort_values("doc_id")
    assert list(got._share) == ["x", "z"] and list(got.columns)[:4] == ["doc_id", "source", "size", "_share"]
    assert list(got.target + 0) == [8.0, 4.0] and list(got.taken) == [8, 4]
