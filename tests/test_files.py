import csv
import io
import json
import re
from collections import Counter

import pytest

from fieldkit.plans import files as jobs
from fieldkit.sources import files
from fieldkit.sources.tables import read_table


@pytest.fixture(scope="module")
def raw(spark, odd):
    return [r.asDict() for r in read_table(spark, odd, "raw_files").collect()]


def made_up(spark, contents, folder="x", end="txt"):
    return spark.createDataFrame([(i, f"{folder}/{i}.{end}", c) for i, c in enumerate(contents)], "file_id long, path string, content string")


def test_tagged_files(spark, odd, raw):
    expected = {}
    for f in raw:
        if not f["path"].startswith("tagged/"):
            continue
        sentences = [[]]
        for line in re.split("\r?\n", f["content"]):
            if not line.strip() or line.startswith("-DOCSTART-"):
                sentences.append([])
            else:
                sentences[-1].append((line.split(" ")[0], line.rsplit(" ", 1)[1] if " " in line else "O"))
        for n, s in enumerate(filter(None, sentences), 1):
            expected[f["file_id"], n] = (f["path"].split("/")[-1].split("-")[0], [w for w, _ in s], [t for _, t in s])
    got = {(r["file_id"], r["sent_no"]): (r["mode"], r["words"], r["tags"]) for r in jobs.scan_tagged(spark, odd).collect()}
    assert got == expected


def test_json_files(spark, odd, raw):
    def row(x):
        author = x.get("author")
        return str((x.get("id"), x.get("text"), x.get("labels"), x.get("rating") and float(x["rating"]),
                    author and (author.get("name"), author.get("age"))))

    expected = Counter()
    for f in raw:
        if f["path"].startswith("json/"):
            for part in [f["content"]] if f["path"].endswith(".json") else re.split("\r?\n", f["content"]):
                try:
                    found = json.loads(part)
                except ValueError:
                    continue
                expected.update(map(row, found if isinstance(found, list) else [found]))
    got = Counter(str((r["id"], r["text"], r["labels"], r["rating"], r["author"] and tuple(r["author"]))) for r in jobs.scan_json(spark, odd).collect())
    assert got == expected


def test_csv_files(spark, odd, raw):
    expected = Counter()
    for f in raw:
        if f["path"].startswith("csv/"):
            for r in csv.DictReader(io.StringIO(f["content"], newline="")):
                text = {k: None if v in ("", "NA", None) else v for k, v in r.items()}
                whole = text.get("item_id") if re.fullmatch(r"[+-]?\d+", text.get("item_id") or "") else None
                try:
                    price = float(text.get("price") or "x")
                except ValueError:
                    price = None
                expected[whole and int(whole), text.get("name"), price, text.get("note")] += 1
    assert Counter(map(tuple, jobs.scan_csv(spark, odd).collect())) == expected


def test_stories_and_labelled_folders(spark):
    stories = made_up(spark, ["One line\n\n Two. \n@highlight\n\nThe sum\n\n@highlight\n\nOf it!", "No summary"])
    got = [tuple(r) for r in files.story_sentences(stories).orderBy("file_id", "part", "sent_no").collect()]
    assert got == [(0, "article", 1, "One line."), (0, "article", 2, "Two."), (0, "highlight", 1, "The sum."), (0, "highlight", 2, "Of it!"),
                   (1, "article", 1, "No summary.")]
    texts = files.labelled_texts(made_up(spark, ["a<br /><br />b\n"], "all/train/pos").union(made_up(spark, ["c"], "all/train/pos", "txt.bak")))
    assert [tuple(r) for r in texts.collect()] == [(0, "train", "pos", "a b")]


def test_rouge_counts_shared_grams(spark):
    pairs = spark.createDataFrame([(1, "the cat the cat", "The cat sat."), (2, "", "a b"), (3, "x", "x")], "id int, summary string, reference string")
    got = {r["n"]: r for r in jobs.rouge(pairs).collect()}
    assert got[1]["examples"] == got[2]["examples"] == 3
    assert got[1]["precision"] == pytest.approx((2 / 4 + 0 + 1) / 3) and got[1]["recall"] == pytest.approx((2 / 3 + 0 + 1) / 3)
    assert got[2]["precision"] == pytest.approx((1 / 3) / 3) and got[2]["f1"] == pytest.approx((2 / 5) / 3)


def test_story_blocks_alternate_segments(spark, tiny):
    for r in jobs.examples_summary(spark, tiny).limit(5).collect():
        assert len(r["input_ids"]) == len(r["segment_ids"]) == 512
        starts = [i for i, x in enumerate(r["input_ids"]) if x == 2]
        assert [r["segment_ids"][i] for i in starts] == [i % 2 for i in range(len(starts))]


def test_choices_have_one_pair_per_option(spark, tiny):
    questions = {(r["file_id"], r["question_no"]): r for r in jobs.scan_multiple_choice(spark, tiny).collect()}
    got = jobs.examples_multiple_choice(spark, tiny).collect()
    assert len(got) == len(questions) > 0
    for r in got:
        assert len(r["input_ids"]) == len(questions[r["file_id"], r["question_no"]]["options"]) == 4
        assert 0 <= r["answer"] < 4 and all(len(x) == 256 and x.count(3) == 2 for x in r["input_ids"])


def test_classifiers_tell_texts_apart(spark, small, tiny):
    rows = jobs.text_folders_classify(spark, small).collect()
    assert sum(r["prediction"] == r["label"] for r in rows) / len(rows) >= 0.6
    scored = jobs.score_batches(spark, tiny).collect()
    assert len({r["guid"] for r in scored}) == len(scored) > 0 and all(abs(sum(r["probs"]) - 1) < 1e-9 and len(r["probs"]) == 3 for r in scored)
