"""Text normalisation, word splitting and word-piece segmentation of corpora.

Normalisation and word splitting are JVM-side regular expressions and a
character translation table built from the Unicode database. Word-piece
segmentation is a greedy per-word loop, so it runs in an Arrow-batched pandas
UDF over the *distinct* words of the corpus only (a word is segmented once,
however often it occurs) and the result is joined back.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

SPECIALS = ["[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"]
MAX_WORD_CHARS = 200

# Removed outright: NUL, the replacement character, and format/control
# characters other than tab, newline and carriage return.
_DROP = r"[\x{0000}\x{FFFD}]|[\p{Cc}\p{Cf}&&[^\t\n\r]]"
# Every white-space character becomes a plain space.
_SPACE = r"[\t\n\r\p{Zs}]"
# Combining marks left over after decomposition.
_MARKS = r"\p{Mn}"

# Punctuation (Unicode P, plus the ASCII symbol ranges) and CJK ideographs stand alone as words.
_PUNCT = r"\p{P}!-/:-@\[-`{-~"
_CJK = r"\x{4E00}-\x{9FFF}\x{3400}-\x{4DBF}\x{F900}-\x{FAFF}\x{20000}-\x{2FA1F}"
WORD_PATTERN = rf"[{_PUNCT}]|[{_CJK}]|[^ {_PUNCT}{_CJK}]+"


@lru_cache(maxsize=1)
def accent_table() -> tuple[str, str, str]:
    """(from, to, multi) built by rule from the Unicode database: every code point
    whose canonical decomposition without combining marks is one other
    character maps to it; ``multi`` lists those that decompose to several."""
    src, dst, multi = [], [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        stripped = "".join(c for c in decomposed if unicodedata.category(c) != "Mn")
        if len(stripped) == 1 and stripped != ch:
            src.append(ch)
            dst.append(stripped)
        elif len(stripped) > 1:
            multi.append(ch)
    return "".join(src), "".join(dst), "".join(multi)


def _fold_python(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in decomposed if unicodedata.category(c) != "Mn")


def letters_left(char: str) -> int:
    """How many letters, spaces aside, a character leaves in the normalised, uncased text."""
    kind = unicodedata.category(char)
    if char in "\0\ufffd\t\n\r" or kind in ("Cc", "Cf", "Zs"):
        return 0
    return len(_fold_python(char))


@pandas_udf(StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_fold_python)


def _char_class(chars: str) -> str:
    """A regex character class of ``chars``, consecutive code points as ranges."""
    points = sorted({ord(c) for c in chars})
    parts, i = [], 0
    while i < len(points):
        j = i
        while j + 1 < len(points) and points[j + 1] == points[j] + 1:
            j += 1
        parts.append(f"\\x{{{points[i]:X}}}" if i == j else f"\\x{{{points[i]:X}}}-\\x{{{points[j]:X}}}")
        i = j + 1
    return "[" + "".join(parts) + "]"


def clean_text(c: Column) -> Column:
    """Drop control characters and turn white space into single spaces, trimmed."""
    t = F.regexp_replace(c, _DROP, "")
    t = F.regexp_replace(t, _SPACE, " ")
    return t


def fold_spaces(c: Column) -> Column:
    return F.trim(F.regexp_replace(c, " {2,}", " "))


def normalize(df: DataFrame, col: str, name: str, uncased: bool = True) -> DataFrame:
    """Clean, fold white space and (uncased) lower-case and strip accents.

    Accents are stripped by a translation table; the rare rows holding a
    character that decomposes into several letters (such as Hangul syllables)
    take an exact Python fold instead, on those rows only.
    """
    cleaned = clean_text(F.col(col))
    if not uncased:
        return df.withColumn(name, fold_spaces(cleaned))
    src, dst, multi = accent_table()
    lowered = F.lower(cleaned)
    fast = F.regexp_replace(F.translate(lowered, src, dst), _MARKS, "")
    if not multi:
        return df.withColumn(name, fold_spaces(fast))
    multi_class = _char_class(multi)
    staged = df.withColumn("_clean", cleaned)
    needs = F.col("_clean").rlike(multi_class)
    plain = staged.where(~needs | F.col("_clean").isNull()).withColumn(
        name, fold_spaces(F.regexp_replace(F.translate(F.lower("_clean"), src, dst), _MARKS, "")))
    special = staged.where(needs).withColumn(name, fold_spaces(_fold_udf(F.col("_clean"))))
    return plain.unionByName(special).drop("_clean")


def split_words(c: Column) -> Column:
    """Words of a normalised sentence: runs of letters, with each punctuation
    mark and CJK ideograph standing alone."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


# ---------------------------------------------------------------- word pieces

class PieceTree:
    """The vocabulary as two character trees: pieces that start a word, and '##' pieces that go on."""

    def __init__(self, tokens: Iterable[str]):
        self.first: dict = {}
        self.later: dict = {}
        for token in tokens:
            node, letters = (self.later, token[2:]) if token.startswith("##") and token != "##" else (self.first, token)
            for letter in letters:
                node = node.setdefault(letter, {})
            node[""] = token

    def pieces(self, word: str, unk: str = "[UNK]", max_chars: int = MAX_WORD_CHARS) -> list[str]:
        """The longest piece at every place in turn; ``unk`` alone if there is none somewhere."""
        found: list[str] = []
        rest, tree = word if len(word) <= max_chars else None, self.first
        while rest:
            node, longest = tree, None
            for letter in rest:
                node = node.get(letter)
                if node is None:
                    break
                longest = node.get("", longest)
            if longest is None:
                return [unk]
            found.append(longest)
            rest = rest[len(longest) - 2 * (tree is self.later):]
            tree = self.later
        return found if rest is not None else [unk]


def wordpiece_table(words: DataFrame, vocab: DataFrame, word_col: str = "word") -> DataFrame:
    """Segment each distinct word once: (word, pieces array<struct<piece, piece_id>>).

    The vocabulary is collected once and shipped to executors as a broadcast
    variable; it is a fixed lookup table (thousands to a few hundred thousand
    entries), not data that grows with the corpus.
    """
    spark = words.sparkSession
    mapping = {r["token"]: int(r["id"]) for r in vocab.select("token", "id").collect()}
    unk_id = mapping.get("[UNK]")
    shared = spark.sparkContext.broadcast(mapping)

    @pandas_udf("array<struct<piece:string, piece_id:int>>")
    def segment(batch: pd.Series) -> pd.Series:
        table = shared.value
        tree = PieceTree(table)
        return batch.map(lambda w: [{"piece": p, "piece_id": table.get(p, unk_id)} for p in tree.pieces(w)])

    distinct = words.select(F.col(word_col).alias("word")).distinct()
    return distinct.select("word", segment(F.col("word")).alias("pieces"))


def piece_ids(words: Column, vocab: DataFrame) -> Column:
    """Word-piece ids of an array of words, in one pass over the rows.

    A batch segments each of its different words once, so rows need not be
    taken apart and put together again. The vocabulary is a fixed model table."""
    mapping = {r["token"]: int(r["id"]) for r in vocab.select("token", "id").collect()}
    shared = vocab.sparkSession.sparkContext.broadcast(mapping)

    @pandas_udf("array<int>")
    def segment(batch: pd.Series) -> pd.Series:
        tree, known = PieceTree(shared.value), {}
        for word in {w for words_ in batch if words_ is not None for w in words_}:
            known[word] = [shared.value[p] for p in tree.pieces(word)]
        return batch.map(lambda words_: [i for w in words_ for i in known[w]] if words_ is not None else [])

    return segment(words)


def merged_pairs(word: str, ranks: dict[tuple[str, str], int]) -> list[str]:
    """Byte-pair segmentation: from single characters, join the neighbours of lowest rank, everywhere
    they stand, until no ranked pair is left."""
    parts = list(word)
    while len(parts) > 1:
        best = min(zip(parts, parts[1:], strict=False), key=lambda pair: ranks.get(pair, len(ranks)))
        if best not in ranks:
            break
        joined: list[str] = []
        for part in parts:
            # A part that was just made is longer than the pair's first half, so it can't be joined again.
            if joined and (joined[-1], part) == best:
                joined[-1] += part
            else:
                joined.append(part)
        parts = joined
    return parts


def subword_table(words: DataFrame, merges: DataFrame) -> DataFrame:
    """(word, subwords) of each distinct word under merges (rank, left, right), a fixed model table."""
    ranks = {(r["left"], r["right"]): int(r["rank"]) for r in merges.collect()}
    shared = words.sparkSession.sparkContext.broadcast(ranks)

    @pandas_udf("array<string>")
    def segment(batch: pd.Series) -> pd.Series:
        return batch.map(lambda w: merged_pairs(w, shared.value))

    return words.select("word").distinct().select("word", segment("word").alias("subwords"))


def special_ids(vocab: DataFrame) -> dict[str, int]:
    rows = vocab.where(F.col("token").isin(SPECIALS)).collect()
    return {r["token"]: int(r["id"]) for r in rows}
