from fieldkit.llm import decontamination


def test_a_leak_is_found_behind_a_passage_with_its_words_only(spark):
    # Made-up words: the document has the passage's words backwards, twice, and far below the passage itself.
    passage = [f"w{chr(97 + i)}x" for i in range(26)]
    filler = ["plain", "words", "of", "no", "benchmark"] * 80
    backwards = passage[::-1] * 2
    docs = [(1, " ".join(backwards + filler + passage + filler)), (2, " ".join(backwards + filler))]
    docs += [(i, " ".join(filler)) for i in range(3, 60)]
    found = decontamination.leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 7)]
