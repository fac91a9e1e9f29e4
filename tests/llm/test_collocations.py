import duckdb
from llm.made_up import documents, no_rows, odd_rows, sentence
from pyspark.sql import functions as F

from fieldkit.llm import collocations


def plain(docs):
    """The same phrases from the SQL statement."""
    con = duckdb.connect()
    con.register("documents", docs.select("text", "lang").toArrow())
    return con.execute(collocations.COLLOCATIONS_SQL).fetchall()


def found(docs):
    return [tuple(r) for r in collocations.collocations(docs).orderBy("lang", "rank").collect()]


def test_phrases_equal_a_plain_count(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    assert found(docs) == sorted(plain(docs)) != []


def test_repeated_passages_and_words_count_every_time(spark):
    passage = sentence(3, 200)
    texts = [f"{passage}\nNew York is big. new york\tis BIG, big big big big" + " x" * i for i in range(30)] + [passage, "new york", "York; new", "is\x0bbig"]
    docs = documents(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en"))
    rows = found(docs)
    assert rows == sorted(plain(docs))
    assert {r[0] for r in rows} == {"en", "und"}


def test_phrases_of_odd_rows(spark):
    assert found(no_rows(spark)) == []
    docs = odd_rows(spark).crossJoin(spark.range(12))
    assert found(docs) == sorted(plain(docs)) != []
