"""Long-context sentence pairs for models that carry memory from one example to the next.

The corpus is one stream of ids. Example w starts at id ``w * memory``: first come the
ids that the model has in memory, then part A, which goes on from there and ends with a
sentence, then part B. B either continues A or starts at a sentence elsewhere. Since
every example's start follows from its number, running totals of sentence lengths place
all sentences at once, and no example waits for the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.functions.hashing import uniform
from fieldkit.operators import tokens
from fieldkit.operators.ranks import running_totals
from fieldkit.plans import corpus
from fieldkit.session import write_table

SEED = 12345
SEQ_LEN = 512
MEMORY = 256


def stretches(sents: DataFrame, step: int, length: int) -> DataFrame:
    """number, ids and ends: ``length`` ids of the stream from every ``step``-th id on, and where sentences end in them.

    An end is the number of the stretch's ids up to and with a sentence's last one; a
    sentence that ends right before the stretch has end 0. The rest of the stream that
    fills no stretch is left out."""
    placed = running_totals(sents, [], [F.col(c) for c in corpus.SENT], {"at": F.size("ids")})
    end = F.col("at") + F.size("ids")
    first = F.greatest(F.lit(0), F.floor((F.col("at") - length) / step) + 1)
    spread = placed.select("at", "ids", end.alias("end"), F.explode(F.sequence(first, F.floor(end / step))).alias("number"))
    start = F.col("number") * step
    skipped = F.greatest(start - F.col("at"), F.lit(0)).cast("int")
    parts = spread.select("number", "at", (F.col("end") - start).cast("int").alias("end"), F.slice(
        "ids", skipped + 1, F.greatest(F.least(start + length - F.col("at"), F.size("ids")).cast("int") - skipped, F.lit(0))).alias("part"))
    gathered = parts.groupBy("number").agg(F.array_sort(F.collect_list(F.struct("at", "end", "part"))).alias("parts"))
    whole = gathered.select("number", F.flatten("parts.part").alias("ids"), F.col("parts.end").alias("ends"))
    # The stream's own start is a sentence's start too.
    return whole.where(F.size("ids") == length).withColumn(
        "ends", F.when(F.col("number") == 0, F.concat(F.array(F.lit(0)), "ends")).otherwise(F.col("ends")))


def memory_pairs(sents: DataFrame, specials: dict[str, int], seed=SEED, seq_len: int = SEQ_LEN, memory: int = MEMORY) -> DataFrame:
    """number, input_ids, segment_ids, targets, a_length and is_contiguous, from sentences (file_id, doc_idx, sent_idx, ids).

    input_ids are the memory, A, [SEP], B, [SEP] and [CLS]; targets the id that follows
    each of them in its own text, with [CLS] for the last two. A ends at a drawn sentence
    end; where no sentence ends in its reach, it takes half the room and B comes from
    elsewhere. A corpus of fewer than four stretches has contiguous pairs alone."""
    room = seq_len - memory - 3
    # One id more than the example holds: the last one's target.
    table = write_table(stretches(sents, memory, memory + room + 1), sents.sparkSession, "id_stretches")
    total = table.count()
    cuts = F.filter("ends", lambda e: (e > memory) & (e < memory + room))
    drawn = F.floor(uniform(f"{seed}/cut", "number") * F.size("cuts")).cast("int")
    a_length = F.when(F.size("cuts") > 0, F.get("cuts", drawn) - memory).otherwise(room // 2)
    goes_on = (F.lit(total < 4) | ((F.size("cuts") > 0) & (uniform(f"{seed}/coin", "number") < 0.5)))
    # Neither the stretch itself nor its neighbours, which hold the same text.
    away = 2 + F.floor(uniform(f"{seed}/other", "number") * max(total - 3, 1))
    opened = table.withColumn("cuts", cuts).select(
        "number", "ids", a_length.alias("a_length"), goes_on.alias("is_contiguous"), ((F.col("number") + away) % max(total, 1)).alias("other"))
    start = F.coalesce(F.get(F.filter("ends", lambda e: (e >= 0) & (e < memory)), F.lit(0)), F.lit(0))
    given = table.select(F.col("number").alias("other"), F.slice("ids", start + 1, room + 1).alias("given"))
    a, n = F.slice("ids", memory + 1, F.col("a_length")), room - F.col("a_length")
    follows = F.slice("ids", memory + 1 + F.col("a_length"), n + 1)
    parts = opened.where("is_contiguous").withColumn("b", follows).unionByName(
        opened.where("not is_contiguous").join(given, "other").withColumn("b", F.slice("given", 1, n + 1)).drop("given"))
    sep, cls_ = F.array(F.lit(specials["[SEP]"])), F.array(F.lit(specials["[CLS]"]))
    return parts.select(
        "number", F.concat(F.slice("ids", 1, memory), a, sep, F.slice("b", 1, n), sep, cls_).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(0), memory + 1 + F.col("a_length")), F.array_repeat(F.lit(1), n + 1), F.array(F.lit(2))).alias("segment_ids"),
        F.concat(F.slice("ids", 2, memory + F.col("a_length")), "b", cls_, cls_).alias("targets"), "a_length", "is_contiguous")


def pairs_with_memory(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of 512 ids over the whole corpus, each after the 256 ids that the model still remembers."""
    sents, vocab = corpus._filled_sentences(spark, base)
    return memory_pairs(sents, tokens.special_ids(vocab))
