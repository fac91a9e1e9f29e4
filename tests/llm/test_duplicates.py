import hashlib
import itertools
import tracemalloc
from collections import Counter

import numpy as np
from llm.made_up import documents, no_rows, odd_rows, sentence

from fieldkit.llm import line_dedup, near_dedup, repeated_text
from fieldkit.llm.components import components
from fieldkit.llm.dart_minhash import signatures
from fieldkit.llm.suffix_sort import as_words, sorted_groups


def test_signatures_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    items = rng.integers(1, 2 ** 63, 2000).astype("u8")
    a = rng.integers(1, 4, 2000) * 0.5
    b = np.where(rng.random(2000) < 0.7, a, a * rng.random(2000) * 2)
    darts = signatures(np.r_[items, items], np.r_[a, b], np.repeat([0, 1], 2000), 3, 4000)
    assert abs((darts[0] == darts[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03
    assert (darts[:2] != 0).all() and (darts[2] == 0).all()


def test_near_copies_share_a_class(spark):
    words = sentence(1, 300).split()
    near = [*words[:150], "other", *words[151:]]
    docs = documents(spark, [sentence(2), " ".join(words), " ".join(near), sentence(3), " ".join(words), sentence(2, 30) + sentence(9, 30)])
    found = dict(near_dedup.near_classes(docs).collect())
    assert found == {1: 1, 2: 2, 3: 2, 4: 4, 5: 2, 6: 6}
    kept = near_dedup.one_of_each(docs)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 4, 6]
    assert kept.columns == docs.columns


def test_exact_similarity_decides_near_the_limit(spark):
    rng = np.random.default_rng(8)
    texts, expected = [], {}
    for i in range(60):
        words = [f"w{n}" for n in rng.integers(0, 10 ** 9, 404)]
        # 400 runs of five words, of which the copy lacks the last 84 (similarity 0.79) or 76 (0.81).
        texts += [" ".join(words), " ".join(words[: 320 if i % 2 else 328])]
        expected |= {2 * i + 1: 2 * i + 1, 2 * i + 2: 2 * i + 2 if i % 2 else 2 * i + 1}
    assert dict(near_dedup.near_classes(documents(spark, texts)).collect()) == expected


def test_classes_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(8)
    texts = []
    for family in range(12):
        words = sentence(family, 220).split()
        for _ in range(12):
            mine = list(words)
            for at in rng.integers(0, len(mine), rng.integers(0, 12)):
                mine[at] = f"new{rng.integers(1000)}"
            texts.append(" ".join(mine))

    def runs(text):
        words = text.split()
        seen = Counter(tuple(words[i: i + 5]) for i in range(len(words) - 4))
        return {(r, i) for r, n in seen.items() for i in range(n)}

    sets, classes = [runs(t) for t in texts], list(range(1, len(texts) + 1))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and classes[a] != classes[b]:
            old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
            classes = [new if c == old else c for c in classes]
    assert 20 < len(set(classes)) < 120
    assert dict(near_dedup.near_classes(documents(spark, texts)).collect()) == dict(enumerate(classes, 1))


def test_near_copies_of_odd_rows(spark):
    found = dict(near_dedup.near_classes(odd_rows(spark)).collect())
    assert found == {i: i for i in range(1, 11)} | {6: 5}
    assert near_dedup.one_of_each(odd_rows(spark)).count() == 11
    assert near_dedup.near_classes(no_rows(spark)).count() == 0


def test_a_large_group_is_linked_through_its_typical_member():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 256, 400).astype("u1")
    rows = np.tile(base, (500, 1))
    for row in rows[1:]:
        row[rng.choice(400, 60, replace=False)] = rng.integers(0, 256, 60)
    links, classes, _ = near_dedup.group_links(rows, 0.8, np.arange(len(rows)), doubt=0)
    assert len(links) == 499 and len(set(classes)) == 1


def test_every_two_members_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "GROUP_ROWS", 6)
    rows = [(1, 20, i) for i in range(20)] + [(2, 6, i) for i in range(30, 36)]
    groups = {}
    for r in near_dedup.in_blocks(spark.createDataFrame(rows, "group long, n long, doc_id long")).collect():
        groups.setdefault(r["group"], set()).add(r["doc_id"])
    met = {(a, b) for ids in groups.values() for a in ids for b in ids if a < b}
    assert met == {(a, b) for ids in (range(20), range(30, 36)) for a in ids for b in ids if a < b}
    assert max(map(len, groups.values())) < 20


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 120)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lines_near_an_earlier_line_are_cut(spark):
    base = [sentence(i, 8) for i in range(8)]
    rng = np.random.default_rng(5)
    texts = []
    for _ in range(30):
        lines = []
        for line in rng.choice(base, 3):
            for _ in range(rng.integers(0, 4)):
                at = rng.integers(0, len(line))
                line = line[:at] + ["", "x", "xy"][rng.integers(0, 3)] + line[at + rng.integers(0, 2):]
            lines.append(str(line))
        texts.append("\n".join([*lines, "", "short", f"Page {len(texts) % 20}", "All rights reserved" + "." * (len(texts) % 3)]))
    seen, expected, removed = [], [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            near = [x for x in seen if min(len(line), len(x)) >= line_dedup.SHORTEST and edits(line, x) <= line_dedup.EDITS]
            if not line or (line not in seen and not near):
                kept.append(line)
            seen.append(line)
        expected.append("\n".join(kept))
        removed.append(text.count("\n") + 1 - len(kept))
    found = line_dedup.without_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == expected
    assert [r["n_removed"] for r in found] == removed


def test_lines_of_odd_rows(spark):
    docs = odd_rows(spark)
    found = {(r["doc_id"], r["n_removed"]): r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert found[None, 0] == sentence(1) and found[1, 0] is None and found[2, 0] == "" and found[4, 0] == "\n\n"
    assert found[5, 0] == sentence(5) and found[6, 1] == ""
    assert line_dedup.without_repeats(no_rows(spark)).count() == 0


def test_suffix_order_is_byte_order():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 2, (300, 50)).astype("u1")[rng.integers(0, 300, 2000)]
    rows[rng.random(2000) < 0.3, 40] = 7
    order, group = sorted_groups(as_words(rows))
    strings = [rows[i].tobytes() for i in order]
    assert strings == sorted(strings)
    assert group.tolist() == np.cumsum([0, *(a != b for a, b in zip(strings, strings[1:], strict=False))]).tolist()


def without_earlier(texts):
    """What is left of each text, in order, by comparing every string of 50 bytes."""
    seen, out = set(), []
    for text in texts:
        data = text.encode()
        gone, mine = bytearray(len(data)), set()
        for i in range(len(data) - 49):
            if data[i: i + 50] in seen:
                gone[i: i + 50] = b"\1" * 50
            mine.add(data[i: i + 50])
        seen |= mine
        out.append((bytes(x for x, y in zip(data, gone, strict=True) if not y), Counter(zip(b"\0" + gone, gone, strict=False))[0, 1]))
    return out


def test_repeated_text_matches_a_comparison_of_all_strings(spark):
    rng = np.random.default_rng(2)
    pool = [sentence(i, 12) for i in range(10)] + ["é" * 40, "ab" * 60, "z" * 130]
    texts = ["".join(str(x)[rng.integers(0, 20):] for x in rng.choice(pool, 5)) for _ in range(40)]
    texts += [texts[3], "x" * 49, "x" * 49, "x" * 50, "x" * 50]
    found = repeated_text.cut_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    for row, (kept, spans) in zip(found, without_earlier(texts), strict=True):
        assert bytes(row["kept"]) == kept and row["n_spans"] == spans
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert row["n_removed"] == row["n_bytes"] - len(kept)


def test_one_phrase_in_very_many_surroundings_is_no_repeat(spark):
    rng = np.random.default_rng(6)
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", "u1")
    phrases = letters[rng.integers(0, 26, (20_000, 16))]
    phrase = min((p.tobytes() for p in phrases), key=lambda p: repeated_text.gram_hashes(p)[0])
    rows = letters[rng.integers(0, 26, (300_000, 84))]
    rows[:, 34:50] = np.frombuffer(phrase, "u1")
    texts = [row.tobytes() for row in rows]
    _, owner, at, around = repeated_text.anchors(texts)
    owner, around = owner[at == 34], around[at == 34]
    # Texts whose surroundings agree in half of their hash's bits, and in nothing else.
    half = around.astype("u4")
    order = np.argsort(half, kind="stable")
    alike = np.flatnonzero(half[order][1:] == half[order][:-1])
    pairs = [texts[owner[order[i + n]]].decode() for i in alike for n in (0, 1)]
    assert pairs and len(set(pairs)) > 1
    assert repeated_text.cut_repeats(documents(spark, pairs)).where("n_removed > 0").count() == 0


def test_surroundings_are_compared_in_little_memory():
    # Random letters made up for the test: many grams, each with four different surroundings.
    rng = np.random.default_rng(3)
    n, size = 60_000, repeated_text.REACH + repeated_text.LENGTH
    anchors = {"keys": np.arange(n, dtype="u8") // np.uint64(4), "ids": np.arange(n), "at": np.full(n, 40, "u4"),
               "context": rng.integers(97, 123, n * size).astype("u1"),
               "before": np.full(n, repeated_text.REACH, "u1"), "after": np.full(n, repeated_text.LENGTH, "u1")}
    # Every other document has the 50 bytes from its gram on in common with the one before it.
    rows = anchors["context"].reshape(n, size)
    rows[1::2, repeated_text.REACH:] = rows[::2, repeated_text.REACH:]
    rows[:, repeated_text.REACH - 1] = np.arange(n) % 2
    tracemalloc.start()
    ids, start, end = repeated_text.covered(anchors)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(ids, start, end, strict=True)) == [(i, 40, 90) for i in range(1, n, 2)]
    assert most < 100e6
    parts = [repeated_text.covered(a) for a in repeated_text.by_gram(anchors, 1000)]
    assert len(parts) == 60 and np.array_equal(np.sort(np.concatenate([p[0] for p in parts])), np.sort(ids))


def test_repeated_text_of_odd_rows(spark):
    found = {r["doc_id"]: r["n_removed"] for r in repeated_text.cut_repeats(odd_rows(spark)).collect()}
    size = len(sentence(5))
    # The long text repeats the sentence of document 5 and that of no other with an id.
    assert found[6] == size and found[5] == 0 and found[7] >= size and found[None] == found[1] == found[2] == 0
    assert repeated_text.cut_repeats(no_rows(spark)).count() == 0
