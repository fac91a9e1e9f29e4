from itertools import accumulate, pairwise

from fieldkit.operators import tokens
from fieldkit.plans import corpus, memory_pairs
from fieldkit.sources.tables import read_table


def check(pairs, sentences, seq_len, memory, cls_, sep):
    stream = [i for s in sentences for i in s]
    ends = set(accumulate(map(len, sentences))) | {0}
    room = seq_len - memory - 3
    assert [p["number"] for p in pairs] == list(range(max(0, (len(stream) - memory - room - 1) // memory + 1)))
    for p in pairs:
        start, n = p["number"] * memory, memory + p["a_length"]
        ids, b = p["input_ids"], p["input_ids"][n + 1: -2]
        assert len(ids) == len(p["targets"]) == len(p["segment_ids"]) == seq_len
        assert ids[:n] == stream[start: start + n] and p["targets"][:n] == stream[start + 1: start + n + 1]
        assert ids[n] == ids[-2] == sep and p["targets"][-2:] == [cls_, cls_] and ids[-1] == cls_
        assert p["segment_ids"] == [0] * (n + 1) + [1] * (len(b) + 1) + [2]
        after = p["targets"][n: -2]
        assert after[:-1] == b
        if p["is_contiguous"]:
            assert start + n in ends and after == stream[start + n: start + n + len(after)]
        else:
            places = [e for e in ends if stream[e: e + len(after)] == after]
            assert places, "the second part starts at a sentence"


def test_memory_is_what_comes_before(spark, small):
    sents, vocab = corpus._filled_sentences(spark, small)
    marks = tokens.special_ids(vocab)
    sentences = [r["ids"] for r in sents.orderBy(*corpus.SENT).collect()]
    pairs = memory_pairs.pairs_with_memory(spark, small).orderBy("number").collect()
    check(pairs, sentences, 512, 256, marks["[CLS]"], marks["[SEP]"])
    share = sum(p["is_contiguous"] for p in pairs) / len(pairs)
    assert len(pairs) > 50 and 0.3 < share < 0.7


def test_few_and_long_sentences(spark):
    marks = {"[CLS]": 0, "[SEP]": 1}
    table = lambda sentences: spark.createDataFrame([(0, i // 3, i, s) for i, s in enumerate(sentences)], "file_id long, doc_idx int, sent_idx int, ids array<int>")
    runs = lambda *sizes: [list(range(a, b)) for a, b in pairwise(accumulate(sizes, initial=2))]
    for sizes in ([5] * 8, [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5] * 4, [2]):
        sentences = runs(*sizes)
        pairs = memory_pairs.memory_pairs(table(sentences), marks, seq_len=24, memory=10).orderBy("number").collect()
        check(pairs, sentences, 24, 10, 0, 1)
    # No sentence ends in reach: the first part takes half the room.
    long = memory_pairs.memory_pairs(table(runs(200)), marks, seq_len=24, memory=10).collect()
    assert {p["a_length"] for p in long} == {5} and not any(p["is_contiguous"] for p in long)
    assert memory_pairs.memory_pairs(table([[1]]).where("ids is null"), marks).count() == 0
