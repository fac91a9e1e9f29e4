import os
import zlib

import numpy as np
import pytest
from llm.made_up import documents, no_rows, odd_rows, sentence

from fieldkit.llm import id_files, packing
from fieldkit.llm.token_ids import TextEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(PATH)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_chunks_give_the_ids_of_whole_texts(encoder):
    texts = ["", " ", "a", "  a b", "a  b", "a b ", "a\n b", "a\n\nb", "a \nb", "x' s't don't we'll", "<|endoftext|> a", "日本 語 1.2.3 a.b, c,. ²³",
             "a\x1c b\x85 c", ". , ., a.. b", "\n", "\na", "a\n. b\n...", "a 's b\n's", sentence(3)]
    for _ in range(2):
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == encoder.direct(text).tolist(), text


@pytest.mark.parametrize("n, kinds", [(1, 1), (5, 3), (1000, 2), (70_000, 40_000)])
def test_codes_are_short_and_read_back(n, kinds):
    ids = (np.random.default_rng(n).pareto(0.5, n) % kinds).astype("i8")
    lengths = id_files.code_lengths(np.bincount(ids))
    assert lengths.max() <= id_files.LONGEST_CODE
    assert sum(2.0 ** -int(x) for x in lengths if x) <= 1
    payload, points = id_files.pack_bits(ids, lengths, id_files.canonical_codes(lengths))
    assert (id_files.unpack_bits(payload, points, n, id_files.lookup(lengths)) == ids).all()


def test_code_lengths_are_optimal_without_a_limit():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21])
    assert (counts * id_files.code_lengths(counts)).sum() == 132
    assert id_files.code_lengths(counts, 3).tolist() == [3] * 8


def test_files_hold_every_document_in_order(spark, encoder, tmp_path):
    docs = odd_rows(spark)
    id_files.write_ids(docs, f"{tmp_path}/ids", PATH, end_id=2)
    rows = sorted(id_files.read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r["start"])
    expected = sorted(((r["doc_id"] or -1, [*encoder.direct(r["text"] or "").tolist(), 2]) for r in docs.collect()), key=lambda x: x[0])
    assert [r["doc_id"] or -1 for r in rows] == [d for d, _ in expected]
    assert sorted(map(str, (r["ids"] for r in rows))) == sorted(str(ids) for _, ids in expected)
    ends = np.cumsum([r["n_tokens"] for r in rows])
    assert [r["start"] for r in rows] == [0, *ends[:-1].tolist()]


def test_files_of_no_documents(spark, tmp_path):
    id_files.write_ids(no_rows(spark), f"{tmp_path}/ids", PATH, end_id=2)
    assert id_files.read_ids(spark, f"{tmp_path}/ids").count() == 0


def test_packing_places_each_id_once_without_padding(spark, encoder):
    docs = odd_rows(spark).union(documents(spark, [sentence(i, 50 * i) for i in range(1, 60)], 100).select(odd_rows(spark).columns))
    docs = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack(docs, PATH, end_id=1).collect()
    for row in docs.collect():
        ids = [*encoder.direct(row["text"] or "").tolist(), 1]
        mine = sorted((p for p in pieces if p["doc_id"] == row["doc_id"]), key=lambda p: p["start"])
        at = 0
        for p in mine:
            assert (p["start"], p["doc_tokens"], p["ids_crc32"]) == (at, len(ids), crc(ids[at: at + p["length"]]))
            at += p["length"]
        assert at == len(ids)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append(p)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at == parts[0]["context"] <= 2048
        assert at & (at - 1) == 0


def test_packing_keeps_repeated_and_unnamed_rows(spark):
    assert packing.pack(odd_rows(spark), PATH, end_id=1).where("start = 0").count() == odd_rows(spark).count()
    assert packing.pack(no_rows(spark), PATH, end_id=1).count() == 0


def test_step_groups_share_tokens_and_cost_evenly():
    sequences = [(1024, [(0, 0, 512), (1, 0, 512)]), (1024, [(2, 0, 1024)])] * 64
    steps = packing.step_groups(sequences, 1024 * 16)
    cost = np.bincount(steps, weights=[sum(n * n for _, _, n in pieces) for _, pieces in sequences])
    assert np.bincount(steps).tolist() == [16] * 8
    assert cost.max() <= 1.2 * cost.min()
