"""Readers of text files, one file per row of (file_id, path, content)."""

from __future__ import annotations

import csv
import io
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LINES = "\r?\n"
#: Characters that end a sentence, with quotes and brackets that may follow them.
SENTENCE_ENDS = (".", "!", "?", "…", "'", '"', "`", "’", "”", ")", "]", "»")


def under(files: DataFrame, pattern: str) -> DataFrame:
    return files.where(F.col("path").rlike(pattern))


def blank(text: Column) -> Column:
    return text.rlike(r"(?U)^\s*$")


def tagged_sentences(files: DataFrame) -> DataFrame:
    """file_id, mode, sent_no, words and tags of token-per-line files.

    A word ends at a line's first space and its tag starts after the last; a line
    without a space has tag O. Blank lines and document markers end sentences."""
    lines = files.select("file_id", F.regexp_extract("path", r"([^/-]*)[^/]*$", 1).alias("mode"),
                         F.posexplode(F.split("content", _LINES)).alias("at", "line"))
    ends = blank(F.col("line")) | F.col("line").startswith("-DOCSTART-")
    file = Window.partitionBy("file_id").orderBy("at")
    tokens = lines.withColumn("part", F.count(F.when(ends, 1)).over(file)).where(~ends)
    tag = F.when(F.instr("line", " ") > 0, F.substring_index("line", " ", -1)).otherwise("O")
    token = F.struct("at", F.substring_index("line", " ", 1).alias("word"), tag.alias("tag"))
    sentences = tokens.groupBy("file_id", "mode", "part").agg(F.array_sort(F.collect_list(token)).alias("t"))
    number = F.row_number().over(Window.partitionBy("file_id").orderBy("part"))
    return sentences.select("file_id", "mode", number.alias("sent_no"), F.col("t.word").alias("words"), F.col("t.tag").alias("tags"))


def json_records(files: DataFrame, schema: str) -> DataFrame:
    """Records of JSON arrays (.json) and of JSON lines (.jsonl); broken lines and other values give no row."""
    arrays = under(files, r"\.json$").select(F.explode(F.from_json("content", "array<string>")).alias("record"))
    lines = under(files, r"\.jsonl$").select(F.explode(F.split("content", _LINES)).alias("record"))
    whole = F.trim("record").startswith("{") & F.try_parse_json("record").isNotNull()
    return arrays.union(lines).where(whole).select(F.from_json("record", schema).alias("r")).select("r.*")


def csv_records(files: DataFrame, columns: dict[str, tuple[str, str]], missing: tuple[str, ...] = ("", "NA")) -> DataFrame:
    """Records of headed CSV files. ``columns`` maps a header to the column's name and its type:
    bigint, double or string. Missing marks, and numbers that can't be read, are null."""
    number = {"bigint": (re.compile(r"[+-]?\d+"), int), "double": (None, float)}
    kinds = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}

    def value(text: str | None, kind: str):
        if text is None or text in missing or kind == "string":
            return None if text in missing else text
        shape, read = number[kind]
        try:
            found = read(text) if shape is None or shape.fullmatch(text) else None
        except ValueError:
            return None
        return found if found is not None and math.isfinite(found) and abs(found) < (2 ** 63 if kind == "bigint" else math.inf) else None

    def run(batches):
        for batch in batches:
            for content in batch["content"].to_pylist():
                records = [r for r in csv.reader(io.StringIO(content or "", newline="")) if r]
                if len(records) < 2:
                    continue
                places = {name: i for i, name in enumerate(records[0])}
                yield pa.RecordBatch.from_arrays([
                    pa.array([value(r[places[h]] if h in places and places[h] < len(r) else None, kind) for r in records[1:]], kinds[kind])
                    for h, (_, kind) in columns.items()], [name for name, _ in columns.values()])

    return files.select("content").mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in columns.values()))


def labelled_texts(files: DataFrame) -> DataFrame:
    """file_id, split, label and text of files kept as split/label/name.txt; mark-up line breaks become spaces."""
    folder = r"([^/]+)/([^/]+)/[^/]+\.txt$"
    text = F.trim(F.regexp_replace(F.regexp_replace("content", r"<br\s*/?>", " "), r"(?U)\s+", " "))
    return under(files, folder).select("file_id", F.regexp_extract("path", folder, 1).alias("split"),
                                       F.regexp_extract("path", folder, 2).alias("label"), text.alias("text"))


def story_sentences(files: DataFrame) -> DataFrame:
    """file_id, part ('article' or 'highlight'), sent_no and sentence of stories.

    Lines after the first ``@highlight`` are the summary. Blank lines go, and a
    sentence without an end mark gets a full stop."""
    lines = files.select("file_id", F.split("content", _LINES).alias("lines")).select(
        "file_id", F.array_position("lines", "@highlight").alias("mark"), F.posexplode("lines").alias("at", "line"))
    line = F.regexp_replace("line", r"(?U)^\s+|\s+$", "")
    ended = F.substring(line, -1, 1).isin(*SENTENCE_ENDS)
    kept = lines.where(~blank(F.col("line")) & (line != "@highlight")).select(
        "file_id", "at", F.when((F.col("mark") > 0) & (F.col("at") >= F.col("mark")), "highlight").otherwise("article").alias("part"),
        F.when(ended, line).otherwise(F.concat(line, F.lit("."))).alias("sentence"))
    number = F.row_number().over(Window.partitionBy("file_id", "part").orderBy("at"))
    return kept.select("file_id", "part", number.alias("sent_no"), "sentence")


def choice_questions(files: DataFrame) -> DataFrame:
    """file_id, split, question_no, context, question, options and answer (0-based) of reading tests."""
    schema = "article string, questions array<string>, options array<array<string>>, answers array<string>"
    read = files.select("file_id", F.regexp_extract("path", r"choices/([^/]+)/", 1).alias("split"), F.from_json("content", schema).alias("r"))
    each = read.select("file_id", "split", F.col("r.article").alias("context"),
                       F.posexplode(F.arrays_zip("r.questions", "r.options", "r.answers")).alias("question_no", "q"))
    return each.select("file_id", "split", "question_no", "context", F.col("q.questions").alias("question"),
                       F.col("q.options").alias("options"), (F.ascii("q.answers") - F.ascii(F.lit("A"))).alias("answer"))
