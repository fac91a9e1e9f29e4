import numpy as np

from fieldkit.operators import tokens
from fieldkit.plans import corpus
from fieldkit.sources.tables import read_table


def _mask_id(spark, base):
    return tokens.special_ids(read_table(spark, base, "vocab"))["[MASK]"]


def _sentences(spark, documents):
    """Made-up documents: every sentence repeats an id of its own, hundreds by document."""
    rows = [(1, d, i, [100 * d + i] * n) for d, sizes in enumerate(documents) for i, n in enumerate(sizes)]
    return spark.createDataFrame(rows, "file_id long, doc_idx int, sent_idx int, ids array<int>")


MARKS = {"[CLS]": -1, "[SEP]": -2}


def _parts(row):
    ids = [int(x) for x in row["input_ids"]]
    middle = ids.index(-2)
    return ids[1:middle], ids[middle + 1: -1]


def test_word_pieces_match_a_search_of_all_cuts():
    vocab = ["un", "una", "##ff", "##aff", "##able", "##a", "a", "##b", "[UNK]"]
    tree = tokens.PieceTree(vocab)
    assert tree.pieces("unaffable") == ["una", "##ff", "##able"]
    assert tree.pieces("aab") == ["a", "##a", "##b"]
    assert tree.pieces("unx") == tree.pieces("x") == tree.pieces("a" * 201) == ["[UNK]"]
    assert tree.pieces("a" * 200) == ["a", *["##a"] * 199]
    assert tree.pieces("") == []


def test_lanes_hold_all_pieces_in_order(spark, tiny):
    sents = corpus._filled_sentences(spark, tiny)[0].orderBy(*corpus.SENT).collect()
    ids = [i for s in sents for i in s["ids"]]
    # With these counts some lanes end exactly at the edge of a window.
    for lanes, length in ((16, 128), (3, 7), (5, (len(ids) // 5 - 1) // 2)):
        n = len(ids) // lanes
        want = {(j, w): (ids[j * n + a: j * n + min(a + length, n - 1)], ids[j * n + a + 1: j * n + min(a + length, n - 1) + 1])
                for j in range(lanes) for w, a in enumerate(range(0, n - 1, length))}
        got = {(r["lane"], r["window"]): (r["inputs"], r["targets"]) for r in corpus.pack_lanes(spark, tiny, lanes, length).collect()}
        assert got == want
