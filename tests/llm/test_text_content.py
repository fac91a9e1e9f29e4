import hashlib
import re

import numpy as np
from llm.made_up import documents, no_rows, odd_rows, sentence

from fieldkit.llm import decontamination, fingerprints, quality, secret_scan, surrogates
from fieldkit.llm.automata import Automaton


def test_fingerprints_add_up_over_paragraphs():
    a, b = sentence(1), sentence(2)
    both = fingerprints.fingerprint(f"{a}\n{b}")
    assert both == fingerprints.fingerprint(f"{b}\n{a}") != fingerprints.fingerprint(f"{a}\n{a}")
    assert fingerprints.add(fingerprints.fingerprint(a), b) == both
    assert fingerprints.remove(both, a) == fingerprints.fingerprint(b)


def test_edited_texts_take_from_the_next_document(spark):
    texts = [sentence(i, 20 * i) for i in range(1, 30)] + ["", "ab", "é🙂" * 9]
    found = fingerprints.fingerprint_edits(documents(spark, texts)).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for i, row in enumerate(found):
        text, half = texts[i], len(texts[i]) // 2
        changed = text[: len(text) - half] + texts[(i + 1) % len(texts)][:half]
        assert row["n_chars"] == len(text) and row["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert row["fingerprint"] == fingerprints.fingerprint(text) and row["edited_fingerprint"] == fingerprints.fingerprint(changed)
        assert 0 <= row["near_next"] <= 1 and (i > 25 or row["near_edited"] > row["near_next"])


def test_half_replaced_texts_stay_alike():
    texts = ["\n".join(f"x{i} = {i}" for i in range(300)), "a" * 199_000, "abcd", "a\nb\nc\nd", sentence(3, 400)]
    others = [sentence(4, 300)] * 5
    changed = [fingerprints.edited(a, b) for a, b in zip(texts, others, strict=True)]
    (_, a), (_, b), (_, c) = map(fingerprints.vectors, (texts, changed, others))
    apart = np.zeros(5, bool)
    near, far = fingerprints.likeness(a, b, apart), fingerprints.likeness(a, c, apart)
    assert (near > 0.3).all() and (near > far + 0.2).all()


def test_fingerprints_of_odd_rows(spark):
    assert fingerprints.fingerprint_edits(odd_rows(spark)).count() == odd_rows(spark).count()
    one = fingerprints.fingerprint_edits(documents(spark, ["abcd"])).first()
    assert one["edited_sha256"] == hashlib.sha256(b"abab").hexdigest()
    assert fingerprints.fingerprint_edits(no_rows(spark)).count() == 0


def test_automata_learn_length_and_prefix():
    rng = np.random.default_rng(0)
    # Made-up access ids: a fixed prefix and sixteen capitals or digits.
    known = ["AK" + "".join(rng.choice(list("XYZ19"), 16)) for _ in range(300)]
    learned = Automaton([secret_scan.symbols(x) for x in known])
    assert learned.log_likelihood("x" * 18) < -20
    assert len(learned.settled) < 200
    fixed = Automaton(["x" * 40] * 200)
    assert fixed.log_likelihood("x" * 40) > -0.1 > -10 > fixed.log_likelihood("x" * 39)


def test_secrets_by_pattern_and_by_format(spark):
    # All credentials here are made up for the test.
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f"{sentence(i, 9)} token = \"{digest(i).upper()[:32]}\" end" for i in range(60)]
    texts += ["API_key: ab1", "é secret=abcdef, AKIA" + "Z9" * 9, f"see {digest(99)}", f"plain {digest(7).upper()[:32]} here", None, ""]
    found = secret_scan.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in found[60:]] == [(0, 0, 0), (1, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]
    assert found[61]["spans"] == "assign:2:15,access:17:39"
    assert found[61]["base_sha256"] == hashlib.sha256(b"assign:2:15,access:17:39").hexdigest()
    assert found[63]["spans"] == "format:6:38"
    assert all(r["spans"].count(":") == 2 for r in found[:60])


def test_secrets_of_odd_rows(spark):
    assert secret_scan.scan(odd_rows(spark)).where("spans <> ''").count() == 0
    assert secret_scan.scan(no_rows(spark)).count() == 0


def test_surrogates_keep_format_and_identity(spark):
    # All personal data here is made up for the test.
    texts = ["Write to jo.doe7@mail.example.com or +1 (212) 555-0134.", "JO.DOE7@mail.example.com called 10.1.2.3 from +1 212-555-0134",
             "Card 4111 1111 1111 1111, then 4111111111111111. Frau Schmidt and Mr. John Smith met госпожа Иванова.", "Version 2.0 of 1999", None]
    found = [r["text"] for r in surrogates.replaced(documents(spark, texts), "k").orderBy("doc_id").collect()]
    for value in ("jo.doe7", "555-0134", "4111 1111 1111 1111", "4111111111111111", "10.1.2.3", "Schmidt", "Smith", "Иванова"):
        assert not any(value.lower() in (t or "").lower() for t in found), value
    assert found[3:] == texts[3:]
    mail = re.search(r"to ([a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com) or (\+1 \(\d{3}\) \d{3}-\d{4})\.$", found[0])
    again = re.search(r"^(\S+) called (\d+\.\d+\.\d+\.\d+) from (\+1 \d{3}-\d{3}-\d{4})$", found[1])
    assert again[1].lower() == mail[1] and re.sub(r"\D", "", again[3]) == re.sub(r"\D", "", mail[2])
    cards = re.search(r"Card (4\d{3} \d{4} \d{4} \d{4}), then (4\d{15})\. Frau ([A-Z][a-z]+) and Mr\. (\w+) ([A-Z][a-z]+) met госпожа ([А-Я][а-я]+)\.", found[2])
    assert cards[1].replace(" ", "") == cards[2] and cards[4] in surrogates.GIVEN["latin", "m"]


def test_names_keep_their_parts_apart_and_together(spark):
    # All personal data here is made up for the test.
    texts = ["Mr John Smith came. Later John Smith left, and Smith's dog too. Monday was fine.", "Mr Smith met Dr Alice Brown and Ms Carol O'Neil.",
             "Smith is no one's name here. Änna@x.com, Herr Dr. Jean-Luc McAdam", "Prof. Dr. Anna K. Brown, SMITH", None]
    found = [r["text"] for r in surrogates.replaced(documents(spark, texts), "k").orderBy("doc_id").collect()]
    given, family = re.match(r"Mr (\w+) (\w+) came\.", found[0]).groups()
    assert found[0] == f"Mr {given} {family} came. Later {given} {family} left, and {family}'s dog too. Monday was fine."
    alice, brown, carol, neil = re.fullmatch(rf"Mr {family} met Dr (\w+) (\w+) and Ms (\w+) (\w+)\.", found[1]).groups()
    assert carol.startswith(surrogates.GIVEN["latin", "f"]) and len({given, family, alice, brown, carol, neil}) == 6
    assert re.fullmatch(r"Smith is no one's name here\. Ä[a-z]+@[a-z]\.com, Herr Dr\. [A-Z][a-z]+ [A-Z][a-z]+", found[2]), found[2]
    assert "Änna" not in found[2] and re.fullmatch(rf"Prof\. Dr\. [A-Z][a-z]+ K\. {brown}, SMITH", found[3])


def test_phones_of_several_countries_and_valid_cards(spark):
    # All personal data here is made up for the test.
    numbers = ["+33 1 23 45 67 89", "+49 30 12345678", "01 23 45 67 89", "030 12345678", "612 34 56 78", "+34 612 345 678", "4111111111111111", "4111-1111-1111-1111", "4111111111111119"]
    plain = ["1700000000000", "12 345 678", "2024-01-02 03:04", "3.14159265358979"]
    found = [r["text"] for r in surrogates.replaced(documents(spark, [f"a {x}, b" for x in numbers + plain]), "k").orderBy("doc_id").collect()]
    for old, new in zip(numbers, found, strict=False):
        assert old not in new and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", f"a {old}, b")
    assert found[0].startswith("a +33 ") and found[1].startswith("a +49 ") and found[9:] == [f"a {x}, b" for x in plain]
    digits = [int(x) for x in re.sub(r"\D", "", found[6])]
    assert sum(digits[1::2]) % 10 == -sum(sum(divmod(2 * x, 10)) for x in digits[::2]) % 10


def test_short_addresses_never_run_out(spark):
    texts = [f"{a}@{b}.com" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrst"]
    found = [r["text"] for r in surrogates.replaced(documents(spark, texts), "k").collect()]
    assert len(set(found)) == len(texts) and not set(found) & set(texts)


def test_surrogates_differ_where_values_do(spark):
    texts = [f"10.0.{i // 250}.{i % 250}" for i in range(600)]
    found = [r["text"] for r in surrogates.replaced(documents(spark, texts), "k").collect()]
    assert len(set(found)) == 600 and not set(found) & set(texts)


def test_surrogates_of_odd_rows(spark):
    found = surrogates.replaced(odd_rows(spark), "k")
    assert found.drop("n_replaced").exceptAll(odd_rows(spark)).count() == 0 and found.count() == odd_rows(spark).count()
    assert surrogates.replaced(no_rows(spark), "k").count() == 0


def test_benchmark_passages_are_found_rephrased_too(spark):
    passages = [sentence(i, 40) for i in range(30)]
    rephrased = passages[4].split()
    rephrased[3:3] = ["quite"]
    rephrased[20] = "new"
    around = " ".join(sentence(50 + i, 70) for i in range(4))
    docs = documents(spark, [around, f"{around} {passages[2].upper()} {around}", f"{around} {' '.join(rephrased)}", passages[9], " ".join(passages[7].split()[:12])])
    bench = spark.createDataFrame([*enumerate(passages), (99, None), (98, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, bench).collect()}
    assert found == {(2, 2), (3, 4), (4, 9)}
    assert sorted(r["doc_id"] for r in decontamination.without_leaks(docs, bench).collect()) == [1, 5]


def test_passages_of_a_large_benchmark_are_found_as_well(spark):
    rng = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(6000)])
    passages = [list(rng.choice(words, 38)) for _ in range(2200)]
    texts, expected = [], set()
    for i in range(0, 2200, 5):
        passage = passages[i].copy()
        if i % 2:
            passage[9] = passage[27] = "new"
            passage[15:15] = ["quite", "other"]
        around = [f"x{n}" for n in rng.integers(0, 4000, 60)]
        texts.append(" ".join([*around[:30], *passage, *around[30:]]))
        expected.add((len(texts), i))
    bench = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(documents(spark, texts), bench).collect()}
    assert found == expected


def test_long_passages_and_large_benchmarks_are_found(spark, monkeypatch):
    rng = np.random.default_rng(6)
    words = np.array([f"w{i}" for i in range(5000)])
    passages = [list(rng.choice(words, n)) for n in (1500, 5000, 38, 300, 129)]
    around = [str(x) for x in rng.choice(words, 900)]
    texts = [" ".join([*around[:400], *p[:60], "new", *p[61:], *around[400:]]) for p in passages] + [" ".join(passages[1][:1500]), " ".join(around)]
    bench = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(passages, 1)], "item_id long, text string")
    for most in (100_000, 2):
        monkeypatch.setattr(decontamination, "MOST_ITEMS", most)
        found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(documents(spark, texts), bench).collect()}
        assert found == {(i, i) for i in range(1, 6)}


def test_answers_need_not_share_words_with_any_passage(spark):
    passage = sentence(3, 40)
    docs = documents(spark, [f"{passage} Forty-two!", f"{passage} {sentence(8, 9)}", *(sentence(i) for i in range(10, 20))])
    bench = spark.createDataFrame([(1, passage, "forty-two"), (2, passage, "?!"), (3, passage, None)], "item_id long, text string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, bench).collect()}
    assert found == {(1, 1), (1, 2), (2, 2), (1, 3), (2, 3)}


def test_benchmark_search_of_odd_rows(spark):
    bench = spark.createDataFrame([(1, sentence(5))], "item_id long, text string")
    found = {r["doc_id"] for r in decontamination.leaks(odd_rows(spark), bench).collect()}
    assert found == {5, 6, 7}
    assert decontamination.leaks(odd_rows(spark), bench.limit(0)).count() == 0
    assert decontamination.leaks(no_rows(spark), bench).count() == 0


def test_common_subsequence_by_bits():
    rng = np.random.default_rng(3)
    for _ in range(30):
        a, b = rng.integers(0, 6, rng.integers(1, 90)), rng.integers(0, 6, rng.integers(0, 90))
        rows = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1, j + 1] = rows[i, j] + 1 if x == y else max(rows[i, j + 1], rows[i + 1, j])
        assert decontamination.common_words(a, b) == rows[-1, -1]


def test_chances_of_all_next_bytes_add_up_to_one(spark):
    docs = documents(spark, [sentence(i, 40) for i in range(20)])
    rows = [(r["size"], r["kind"], bytes(r["grams"]), bytes(r["chances"])) for r in quality.packed(quality.model(docs)).collect()]
    scorer = quality.Scorer(rows)
    for context in (b"owab", b" baw", b"zzzz", b"\n\n\n\n"):
        keys = np.array([int.from_bytes(context + bytes([i]), "big") for i in range(256)])
        assert abs(np.exp(scorer.score(keys)).sum() - 1) < 1e-3


def test_strange_text_is_rejected_and_trusted_text_kept(spark):
    plain = [sentence(i % 9, 60 + i) for i in range(120)]
    docs = documents(spark, [*plain, "#$% &*( ZQX!! " * 40, None, ""])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(1, 101)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r["keep"] for r in quality.judged(docs, labels).collect()}
    assert sum(found[i] for i in range(1, 121)) >= 114
    assert not found[121] and not found[122] and not found[123]
    assert quality.kept(docs, labels).columns == docs.columns


def test_quality_of_odd_rows(spark):
    labels = spark.createDataFrame([(5, 1, None), (None, 1, 0), (6, None, None)], "doc_id long, quality int, toxic int")
    assert quality.judged(odd_rows(spark), labels).count() == odd_rows(spark).count() - 1
    assert quality.judged(odd_rows(spark), labels.limit(0)).where("keep").count() > 0
    assert quality.judged(no_rows(spark), labels).count() == 0
