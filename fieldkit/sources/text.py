"""Readers that turn raw text tables into typed, clean records.

Each reader sets malformed input aside instead of failing the whole job, and
returns both the clean rows and, where useful, a quarantine of the rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkit.operators.ranks import running_totals
from fieldkit.sources.impressions import strip_ws

_INT = r"[+-]?[0-9]+"
_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_TRIPLE = rf"^({_INT}):({_INT}):({_NUM})$"


def strip_line(c: Column) -> Column:
    """Drop one trailing carriage return, then trim white space."""
    return strip_ws(F.regexp_replace(c, r"\r$", ""))


# ---------------------------------------------------------------- field-aware sparse lines

def parse_field_sparse(lines: DataFrame, line: str = "line", key: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Parse ``LABEL field:feature:value ... [%impression]`` lines.

    Returns (parsed, quarantine). Blank lines are skipped; a line whose label
    or any triple does not parse goes to the quarantine with its key. Label is
    1 when its number is above 0, else 0; field and feature shift to 0-based.
    """
    text = strip_line(F.col(line))
    staged = lines.select(key, text.alias("_t")).where(F.col("_t") != "")
    pct = F.instr("_t", "%")
    body = F.when(pct > 0, F.expr("substring(_t, 1, instr(_t, '%') - 1)")).otherwise(F.col("_t"))
    imp = F.when(pct > 0, strip_ws(F.expr("substring(_t, instr(_t, '%') + 1)")))
    staged = staged.select(key, F.col("_t").alias("line"), F.split(strip_ws(body), " +").alias("_tok"), imp.alias("impression"))
    label_tok = F.element_at("_tok", 1)
    label_ok = label_tok.rlike(rf"^{_NUM}$")
    triples = F.slice("_tok", 2, F.size("_tok"))
    all_ok = F.forall(triples, lambda t: t.rlike(_TRIPLE))
    parsed_triples = F.transform(triples, lambda t: F.struct(
        # try_cast: the optimizer may evaluate this before the malformed rows are filtered out.
        (F.regexp_extract(t, _TRIPLE, 1).try_cast("int") - 1).alias("field"),
        (F.regexp_extract(t, _TRIPLE, 2).try_cast("long") - 1).alias("feature"),
        F.regexp_extract(t, _TRIPLE, 3).try_cast("double").alias("value"),
    ))
    checked = staged.withColumn("_ok", label_ok & all_ok & (F.size("_tok") >= 1))
    good = checked.where("_ok").select(
        key,
        F.when(label_tok.try_cast("double") > 0, 1).otherwise(0).alias("label"),
        parsed_triples.alias("features"),
        "impression",
    )
    bad = checked.where(~F.col("_ok")).select(key, "line", F.lit("malformed").alias("reason"))
    return good, bad


# ---------------------------------------------------------------- labelled texts

LABELS = ["negative", "neutral", "positive"]


def strip_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^\\x{FEFF}", "")


def labelled_examples(raw: DataFrame, labels: list[str] = LABELS) -> tuple[DataFrame, DataFrame]:
    """Clean labelled examples and the quarantine of train/dev rows without a known label.

    Identical rows count once; a guid with several different rows raises.
    """
    distinct = raw.dropDuplicates()
    label = F.lower(strip_ws(F.col("label")))
    label_id = F.element_at(F.array(*[F.lit(i) for i in range(len(labels))]),
                            F.array_position(F.array(*[F.lit(l) for l in labels]), label).cast("int"))
    label_id = F.when(F.array_position(F.array(*[F.lit(l) for l in labels]), label) > 0, label_id)
    text_b = strip_bom(F.col("text_b"))
    keywords = strip_bom(F.col("keywords"))
    clean = distinct.select(
        "guid", "split",
        strip_bom(F.col("text_a")).alias("text_a"),
        F.when(text_b == "", F.lit(None).cast("string")).otherwise(text_b).alias("text_b"),
        F.when(keywords.isNull(), F.array().cast("array<string>"))
        .otherwise(F.filter(F.split(keywords, "_"), lambda k: k != "")).alias("keywords"),
        label_id.cast("int").alias("label_id"),
        F.col("label").alias("_raw_label"),
    )
    needs_label = F.col("split").isin("train", "dev") & F.col("label_id").isNull()
    quarantine = clean.where(needs_label).select("guid", "split", "_raw_label")
    good = clean.where(~needs_label).drop("_raw_label")
    return good, quarantine


def require_unique(df: DataFrame, key: str) -> None:
    """Raise when ``key`` is held by rows that differ."""
    dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(5).collect()
    if dup:
        raise ValueError(f"{key} repeats with different content: {[r[key] for r in dup]}")


# ---------------------------------------------------------------- corpus lines

def corpus_documents(lines: DataFrame) -> DataFrame:
    """Lines of each file in line order; a blank line ends a document.

    Returns (file_id, doc_idx, sent_idx, text) for every non-blank line. The
    previous line's blankness comes from running maxima (line number of the
    last line and of the last blank line before each line), and document
    numbers from a running count of document starts, both computed by
    ``running_totals`` so that one huge file still spreads over many tasks.
    """
    staged = lines.select("file_id", "line_no", strip_line(F.col("text")).alias("text"))
    staged = staged.withColumn("_blank", F.col("text") == "")
    prev = running_totals(
        staged, ["file_id"], [F.col("line_no")],
        {"_last_line": F.col("line_no"), "_last_blank": F.when(F.col("_blank"), F.col("line_no"))},
        how="max",
    )
    starts = prev.where(~F.col("_blank")).withColumn(
        "_start",
        F.when(F.col("_last_line").isNull() | (F.col("_last_blank") == F.col("_last_line")), 1).otherwise(0),
    )
    numbered = running_totals(
        starts, ["file_id"], [F.col("line_no")],
        {"_starts_before": F.col("_start"), "_lines_before": F.lit(1)},
    )
    numbered = numbered.withColumn("doc_idx", (F.col("_starts_before") + F.col("_start") - 1).cast("int"))
    firsts = numbered.where(F.col("_start") == 1).select("file_id", "doc_idx", F.col("_lines_before").alias("_first"))
    out = numbered.join(firsts, ["file_id", "doc_idx"])
    return out.select("file_id", "doc_idx", (F.col("_lines_before") - F.col("_first")).cast("int").alias("sent_idx"), "text")


def text_lines(lines: DataFrame) -> DataFrame:
    """One example per non-blank line; ' ||| ' splits a pair."""
    t = strip_line(F.col("text"))
    staged = lines.select("file_id", "line_no", t.alias("_t")).where(F.col("_t") != "")
    pos = F.instr("_t", " ||| ")
    return staged.select(
        "file_id", "line_no",
        F.when(pos > 0, strip_ws(F.expr("substring(_t, 1, instr(_t, ' ||| ') - 1)"))).otherwise(F.col("_t")).alias("text_a"),
        F.when(pos > 0, strip_ws(F.expr("substring(_t, instr(_t, ' ||| ') + 5)"))).alias("text_b"),
    )


# ---------------------------------------------------------------- question answering


# ---------------------------------------------------------------- tagged tokens

def tagged_sentences(tokens: DataFrame) -> DataFrame:
    """Sentences of words, gold tags and predicted tags in position order."""
    kept = tokens.where(F.col("word") != "-DOCSTART-").select(
        "sent_id", "pos", "word", F.coalesce(F.col("tag"), F.lit("O")).alias("tag"), "pred_tag")
    grouped = kept.groupBy("sent_id").agg(F.array_sort(F.collect_list(F.struct("pos", "word", "tag", "pred_tag"))).alias("_t"))
    return grouped.select(
        "sent_id",
        F.transform("_t", lambda t: t["word"]).alias("words"),
        F.transform("_t", lambda t: t["tag"]).alias("tags"),
        F.transform("_t", lambda t: t["pred_tag"]).alias("pred_tags"),
        F.size("_t").cast("int").alias("n_tokens"),
    )


# ---------------------------------------------------------------- graphs
