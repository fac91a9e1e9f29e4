"""Small documents made up for the tests, odd rows included."""

from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, key string, at int, n_removed int"


def sentence(seed: int, words: int = 60) -> str:
    """Words that only documents of the same seed share."""
    return " ".join(f"{'bcdfgklmnprst'[(seed * 7 + i * 5) % 13]}{'aeiou'[(seed + i * i) % 5]}w{chr(97 + (seed * 3 + i) % 26)}{chr(97 + i % 26)}{chr(97 + seed % 26)}" for i in range(words))


def documents(spark, texts, first_id: int = 1):
    """Documents with the given texts, and further columns whose names jobs use inside."""
    rows = [(i, t, "en", "k", 1, 7) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_rows(spark):
    """Null and empty texts, a null id, repeated rows, ties and a very long text."""
    long = " ".join(sentence(i) for i in range(300))
    rows = [(None, sentence(1)), (1, None), (2, ""), (3, "   "), (4, "\n\n"), (5, sentence(5)), (5, sentence(5)), (6, sentence(5)),
            (7, long), (8, "ünï çødé 日本語 текст 🙂"), (9, "a"), (10, "|||")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({
        "lang": F.lit(None).cast("string"), "key": F.lit("k"), "at": F.lit(1), "n_removed": F.lit(7)})


def no_rows(spark):
    return spark.createDataFrame([], SCHEMA)
