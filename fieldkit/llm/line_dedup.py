"""Removal of lines that repeat, exactly or within a few edits, an earlier line of the corpus.

Lines within ``edits`` edits of each other share at least one of ``edits + 1``
segments, shifted by at most as many places. Every line lists its own segments and,
for lines up to ``edits`` characters shorter, the substrings where those lines'
segments can lie; a pair that agrees on none is too far apart. Only hashes of these
substrings are shuffled. Lines that share one are then read again and compared by an
edit distance whose band is ``edits`` wide.

Everything is made of DataFrame functions, so no line leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkit.session import write_table

EDITS = 2
#: A written table of at most so many short rows is broadcast; larger ones are joined by a shuffle.
BROADCAST_ROWS = 400_000
BROADCAST_BYTES = 48_000_000
#: In lines of so many characters two edits change a tenth at most; shorter lines repeat only lines equal to them.
SHORTEST = 20


def small_side(table: DataFrame, packed: str | None = None) -> DataFrame:
    """``table``, to be broadcast if its counted rows, and the bytes in its column ``packed``, allow it."""
    size = table.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(packed) if packed else F.lit(0)).alias("bytes")).first()
    return F.broadcast(table) if size["rows"] <= BROADCAST_ROWS and (size["bytes"] or 0) <= BROADCAST_BYTES else table


def segment(i: int, length: Column, edits: int) -> tuple[Column, Column]:
    """0-based start and size of segment ``i`` of a line of ``length`` characters."""
    parts = edits + 1
    start = F.floor(F.lit(i) * length / parts).cast("int")
    return start, F.floor(F.lit(i + 1) * length / parts).cast("int") - start


def shared_substrings(line: Column, length: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """Hashes of the line's own segments, and of places where shorter or equal lines' segments can lie.

    The left end of a segment moves by at most its number, its right end by at most
    the number of segments after it, or else another segment is free of edits.
    """
    own, other = [], []
    for shorter in range(edits + 1):
        of = length - shorter
        for i in range(edits + 1):
            start, size = segment(i, of, edits)
            for shift in range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1):
                found = F.xxhash64(F.lit(i), of, F.substring(line, start + shift + 1, size))
                (own if shorter == shift == 0 else other).append(found)
    return own, other


def lines_of(docs: DataFrame) -> DataFrame:
    """doc_id, at (line number), line and h (its hash), for lines with text. Blank lines part paragraphs and repeat nothing."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("h", F.xxhash64(F.lit(7), "line"))


def near_lines(lines: DataFrame, edits: int = EDITS) -> DataFrame:
    """Pairs (h, other) of different lines within ``edits`` edits, each pair once, among lines of ``SHORTEST`` characters or more."""
    lines = lines.where(F.char_length("line") >= SHORTEST)
    n = F.char_length("line")
    own, other = shared_substrings(F.col("line"), n, edits)
    made = lines.select("h", F.explode(F.array(
        *(F.struct(k.alias("key"), F.lit(True).alias("own")) for k in own),
        *(F.struct(k.alias("key"), F.lit(False).alias("own")) for k in other),
    )).alias("k")).select("h", "k.key", "k.own")
    group = Window.partitionBy("key")
    met = made.withColumns({
        "low": F.min("h").over(group), "high": F.max("h").over(group), "any_own": F.max("own").over(group),
    }).where(F.col("any_own") & (F.col("low") != F.col("high"))).select("key", "own", "h").distinct()
    met = write_table(met, lines.sparkSession, "near_lines")
    few = small_side(write_table(met.select("h").distinct(), lines.sparkSession, "near_lines"))
    texts = lines.join(few, "h", "left_semi").groupBy("h").agg(F.first("line").alias("line"))
    both = met.join(texts, "h")
    a = both.where("own").select("key", F.col("h").alias("h"), F.col("line").alias("line"))
    b = both.select("key", F.col("h").alias("other"), F.col("line").alias("other_line"))
    close = F.levenshtein("line", "other_line", edits) >= 0
    pairs = a.join(b, (a["key"] == b["key"]) & (F.col("h") != F.col("other")) & close)
    return pairs.select(F.least("h", "other").alias("h"), F.greatest("h", "other").alias("other")).distinct()


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """doc_id and the numbers of its lines that have an equal or near line before them.

    Before means in a document with a smaller doc_id, or higher up in the same one.
    """
    lines = lines_of(docs)
    places = write_table(lines.select("h", "doc_id", "at"), docs.sparkSession, "line_places")
    firsts = places.groupBy("h").agg(F.min(F.struct("doc_id", "at")).alias("first"))
    pairs = near_lines(lines, edits)
    both = pairs.select("h", "other").union(pairs.select("other", "h"))
    earliest = both.join(firsts.select(F.col("h").alias("other"), F.col("first").alias("near")), "other").groupBy("h").agg(F.min("near").alias("near"))
    seen = firsts.join(earliest, "h", "left").select("h", F.least("first", "near").alias("seen"))
    here = F.struct("doc_id", "at")
    gone = places.join(seen, "h").where(F.col("seen") < here)
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set("at")).alias("repeated"))


def without_repeats(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """``docs`` with repeated lines cut from text, plus n_lines and n_removed.

    Null and empty texts and null ids pass unchanged, all rows of a repeated id lose
    the same lines, and other columns stay as they are.
    """
    known = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    gone = repeated_lines(known.select("doc_id", "text"), edits).toDF("_doc_id", "_repeated")
    gone = small_side(write_table(gone, docs.sparkSession, "repeated_lines"))
    lines = F.split("text", "\n", -1)
    kept = F.filter(lines, lambda _, i: ~F.array_contains("_repeated", i))
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc_id"), "left")
    return joined.withColumns({
        "n_lines": F.coalesce(F.size(lines), F.lit(0)),
        "n_removed": F.coalesce(F.size("_repeated"), F.lit(0)),
        "text": F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")),
    }).drop("_doc_id", "_repeated")
