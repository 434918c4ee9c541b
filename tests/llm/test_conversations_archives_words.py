"""Prefix trie, web archives and spelling variants against plain Python. All chat turns, pages and words are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from sharelens.llm import prefix_trie, spelling, warc
from sharelens.session import shared_dir

TURNS = "conv_id long, position long, role string, text string, sequence string"


def plain_trie(talks: dict[int, tuple]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[talks[c][:d]].append(c)
        ends[talks[c]].append(c)

    def node(v):
        below = [u for u in members if u[: len(v)] == v]
        kids = [u for u in below if len(u) == len(v) + 1]
        leaves = sum(not any(len(w) > len(u) and w[: len(u)] == u for w in below) for u in below)
        saved = sum((len(members[u]) - 1) * len(u[-1][1].encode()) for u in below if u)
        joined = ",".join(map(str, ends[v])).encode()
        return members[v][0], len(v), members[v[:-1]][0] if v else None, len(members[v]), len(kids), leaves, saved, sha256(joined).hexdigest()

    return sorted(map(node, members), key=str)


@pytest.mark.parametrize("partitions", [1, 13])
def test_trie_of_one_and_of_many_shards(spark, partitions):
    rng = random.Random(5)
    talks = {c: tuple((rng.choice("ab"), rng.choice(["", "ü", "hello"])) for _ in range(rng.choice([0, 1, 3, 5]))) for c in range(120)}
    talks |= {c: (("a", "hello"),) * 4 for c in range(200, 260)} | {300: (("b", "ü"),) * 90}
    rows = [(c, 2 * i, r or None, t or None, "kept out") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    rows += [(c, None, "x", "y", None) for c, talk in talks.items() if not talk] + [(None, 0, "a", "b", None)]
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = prefix_trie.trie_report(prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS))).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got), key=str) == plain_trie(talks)


def test_trie_of_no_conversations_has_no_nodes(spark):
    assert prefix_trie.trie_report(prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))).collect() == []


def test_queue_returns_everything_in_order_although_it_spills():
    rng, queue, held, popped = random.Random(1), prefix_trie.SpillingQueue(7), [], []
    for step in range(500):
        item = (rng.randrange(50), step)
        queue.push(item)
        held.append(item)
        if step % 3 == 0:
            popped.append(queue.pop())
            assert popped[-1] == min(held)
            held.remove(popped[-1])
    assert len(queue.runs) > 5 and [queue.pop() for _ in held] == sorted(held) and queue.first() is None


PAGES = "page_id long, url string, html string, bundle int"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(2)
    texts = [None, "", "short", "short", "é" * 50, "é" * 50, "x" * 99, "x" * 99, "WARC/1.1\r\n\r\n" * 20, "y" * 3_000_000]
    texts += ["".join(rng.choices("ab <>\r\n", k=rng.randrange(60, 140))) for _ in range(50)] + ["z" * 200] * 30
    links = [None, "https://a.example/?q=%20ü", "https://a.example/ x "]
    return [(i, links[i % 3], t, i) for i, t in enumerate(texts)] + [(7, None, "x" * 99, 0)]


def test_archive_holds_every_page_once(spark, pages, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 500)
    monkeypatch.setattr(warc, "BUNDLE_BYTES", 5000)
    index = warc.write_archive(spark.createDataFrame(pages, PAGES), shared_dir(spark, "test"), "2024-05-01T00:00:00Z")
    first = {}
    for i, _, text, _ in pages:
        first[text] = min(i, first.get(text, i))
    expected = []
    for i, link, text, _ in pages:
        body = (text or "").encode()
        whole = len(body) < 100 or first[text] == i
        expected.append((str(i), "response" if whole else "revisit", None if whole else str(first[text]), link, len(body), sha256(body).hexdigest(), body if whole else None))
    got = [(*r[:6], None if r.payload is None else bytes(r.payload)) for r in warc.read_archive(index).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    some = warc.fetch_records(index, spark.createDataFrame([("9",), ("20",), ("none",)], "record string")).collect()
    assert {(r.record, r.payload_digest) for r in some} == {(e[0], e[5]) for e in expected if e[0] in ("9", "20")}
    assert index.select("bundle").distinct().count() > 2 and index.where("frame > 1").count() > 0


def test_bundles_are_plain_zstandard_files(spark, pages):
    import zstandard

    index = warc.write_archive(spark.createDataFrame(pages, PAGES).coalesce(1), shared_dir(spark, "test"), "2024-05-01T00:00:00Z")
    (bundle,) = (r.bundle for r in index.select("bundle").distinct().collect())
    with open(bundle.removeprefix("file://"), "rb") as file:
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert len(list(warc.parse_records(whole))) == len(pages)


def test_no_pages_make_an_empty_archive(spark):
    index = warc.write_archive(spark.createDataFrame([], PAGES), shared_dir(spark, "test"), "2024-05-01T00:00:00Z")
    assert index.count() == 0 and warc.read_archive(index).count() == 0


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def test_spelling_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "DICTIONARY", 60)
    monkeypatch.setattr(spelling, "PART", 5)
    rng, words = random.Random(3), {"aaaaaa", "aaaaaaa", "aaaaaaaa", "𝒳bcdefg", "ybcdefg", "bcdefg"}
    for _ in range(60):
        word = "".join(rng.choices("abé", k=rng.randrange(6, 19)))
        for _ in range(4):
            at = rng.randrange(len(word))
            words |= {word, word[:at] + word[at + 1 :], word[:at] + "c" + word[at:], word[:at] + "b" + word[at + 1 :]}
    counts = Counter({w: rng.choice([1, 4, 5, 6, 30, 200]) for w in words if len(w) >= 6})
    rows = [(w, "n") for w, n in counts.items() for _ in range(n)] + [(None, "n"), ("", "n")] + [("short", "n")] * 9
    kept = {w: n for w, n in counts.items() if n >= 5}
    near = {w: [v for v in kept if one_edit(v, w)] for w in kept}
    form = {w: min(near[w], key=lambda v: (-kept[v], v)) for w in kept if near[w]}
    form = {w: v for w, v in form.items() if kept[v] >= 5 * kept[w]}

    def root(w):
        return root(form[w]) if w in form else w

    expected = [(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()]
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, form string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(form) > 20
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_two_grams_without_common_characters_cover_every_word():
    frequent = {"aaa": 9, "aaaa": 9, "aab": 2}
    for word in ("aaaaaa", "aaabaab", "aabaabaabaab", "bcdefghijk"):
        (left, a), (right, b) = spelling.cover(word, frequent)
        assert left + len(a) <= right and word[left:].startswith(a) and word[right:].startswith(b)
    with pytest.raises(ValueError):
        spelling.spelling_variants(None, min_chars=5)
