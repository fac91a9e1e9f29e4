"""Order-independent document fingerprints that can be updated paragraph by paragraph.

A paragraph (a line of the text) hashes to a wide vector, and a document's
fingerprint is the sum of its paragraphs' vectors, each lane modulo a power of two.
Hence ``add`` and ``remove`` of a paragraph need neither the rest of the text nor
its order, and equal multisets of paragraphs have equal fingerprints.

The vector has two parts. ``WHOLE`` lanes of 64 bits hold a cryptographic digest of
the paragraph and decide equality. ``PIECES`` lanes of 32 bits count signed hashes
of the 12 bytes that end in each byte of the paragraph, fewer at its start, with how
often they came before in it: sums of these keep angles, so the cosine of two fingerprints estimates how much text two
documents share, short lines included.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.ordering import in_order, with_range

WHOLE, PIECES, GRAM = 8, 256, 12
SLICE_CHARS = 1_000_000


def vectors(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of each text's fingerprint: (n, WHOLE) uint64 and (n, PIECES) int32."""
    raw = [t.encode("utf-8", "surrogatepass") for t in texts]
    whole = np.zeros((len(raw), WHOLE), "u8")
    for i, text in enumerate(raw):
        digests = b"".join([hashlib.blake2b(p).digest() for p in text.split(b"\n")])
        whole[i] = np.frombuffer(digests, "<u8").reshape(-1, WHOLE).sum(axis=0, dtype="u8")
    joined = bytes(GRAM) + b"\n".join(raw) + b"\n"
    n = len(joined) - GRAM
    # The last eight bytes up to each place, and the four before them.
    late = np.ndarray(n, "<u8", joined, GRAM - 7, (1,)).copy()
    early = np.ndarray(n, "<u4", joined, GRAM - 11, (1,)).astype("u8")
    place = np.arange(n)
    breaks = np.frombuffer(joined, "u1", offset=GRAM) == 10
    begins = np.maximum.accumulate(np.concatenate([[0], np.where(breaks, place + 1, 0)[:-1]]))
    length = place - begins + 1
    # Near the start of a paragraph, bytes before it are blanked.
    short = np.flatnonzero(length < GRAM)
    cut = (8 * np.maximum(8 - length[short], 0)).astype("u8")
    late[short] = late[short] >> cut << cut
    cut = (8 * np.minimum(GRAM - length[short], 4)).astype("u8")
    early[short] = early[short] >> cut << cut
    at = late * np.uint64(0x9E3779B97F4A7C15)
    at ^= early * np.uint64(0xC2B2AE3D27D4EB4F)
    at ^= at >> np.uint64(29)
    at *= np.uint64(0xBF58476D1CE4E5B9)
    inside = np.flatnonzero(~breaks)
    ends = np.cumsum([len(x) + 1 for x in raw])
    owner = np.searchsorted(ends, inside, side="right")
    at = at[inside]
    # A gram's second occurrence in a paragraph counts as another gram, and so on, so
    # that text which repeats itself doesn't outweigh all else.
    alike = at + np.cumsum(breaks)[inside].astype("u8") * np.uint64(0x94D049BB133111EB)
    order = np.argsort(alike)
    alike = alike[order]
    again = np.flatnonzero(alike[1:] == alike[:-1]) + 1
    first = np.arange(len(alike))
    first[again] = 0
    nth = again - np.maximum.accumulate(first)[again]
    again = order[again]
    at[again] = (at[again] ^ nth.astype("u8")) * np.uint64(0xD6E8FEB86659FD93)
    at[again] ^= at[again] >> np.uint64(32)
    at[again] *= np.uint64(0xD6E8FEB86659FD93)
    lane = owner * PIECES + (at >> np.uint64(56)).astype("i8") % PIECES
    sign = ((at >> np.uint64(40)) & np.uint64(1)).astype("f8") * 2 - 1
    sums = np.bincount(lane, weights=sign, minlength=len(raw) * PIECES).astype("i8")
    return whole, sums.astype("i4").reshape(-1, PIECES)


def written(whole: np.ndarray, pieces: np.ndarray) -> str:
    return base64.b64encode(whole.astype("<u8").tobytes() + pieces.astype("<i4").tobytes()).decode()


def read(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    raw = base64.b64decode(fingerprint)
    return np.frombuffer(raw[: 8 * WHOLE], "<u8"), np.frombuffer(raw[8 * WHOLE:], "<i4")


def fingerprint(text: str | None) -> str:
    whole, pieces = vectors([text or ""])
    return written(whole[0], pieces[0])


def add(fingerprint_: str, paragraphs: str) -> str:
    """The fingerprint after ``paragraphs`` (one or more lines) joined the document."""
    (a, b), (whole, pieces) = read(fingerprint_), vectors([paragraphs])
    return written(a + whole[0], b + pieces[0])


def remove(fingerprint_: str, paragraphs: str) -> str:
    """The fingerprint after ``paragraphs`` left the document."""
    (a, b), (whole, pieces) = read(fingerprint_), vectors([paragraphs])
    return written(a - whole[0], b - pieces[0])


def likeness(a: np.ndarray, b: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Cosine of the gram parts, row by row, from 0 to 1; 1 where the fingerprints are the ``same``."""
    a, b = a.astype("f8"), b.astype("f8")
    size = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = np.clip((a * b).sum(axis=1) / np.maximum(size, 1), 0, 1)
    return np.where(same, 1.0, cosine)


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, with their likeness.

    The edited text of a document ends in the start of the next document by
    ascending doc_id (after the last comes the first). Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A null
    text counts as empty, a null id sorts first, repeated ids follow each other by
    text, and other columns are ignored. One shuffle moves each text once; the first
    document of a range also goes to the end of the range before.
    """
    spark = docs.sparkSession
    rows = with_range(docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    # At most one row per shuffle partition reaches the driver.
    place = F.coalesce("doc_id", F.lit(-(2 ** 62)))
    firsts = sorted((r["_range"], r["first"]) for r in rows.groupBy("_range").agg(F.min(place).alias("first")).collect())
    if not firsts:
        firsts = [(0, 0)]
    before = [firsts[-1][0], *(r for r, _ in firsts[:-1])]
    follows = spark.createDataFrame([(f, b) for (_, f), b in zip(firsts, before, strict=True)], "_place long, _before int")
    copies = rows.withColumn("_place", place).join(F.broadcast(follows), "_place", "left").select(
        "doc_id", "text", F.explode(F.array_compact(F.array(
            F.struct(F.col("_range"), F.lit(False).alias("borrowed")),
            F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("_range"), F.lit(True).alias("borrowed"))),
        ))).alias("to")).select("doc_id", "text", "to._range", "to.borrowed")

    def run(batches):
        held: list[tuple[int | None, str]] = []
        where, size, closed = None, 0, False

        def result():
            texts = [t for _, t in held]
            changed = [edited(a, b) for a, b in zip(texts, texts[1:], strict=False)]
            (whole, pieces), (whole2, pieces2) = vectors(texts), vectors(changed)
            return pa.RecordBatch.from_arrays([
                pa.array([d for d, _ in held[:-1]], pa.int64()), pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed]),
                pa.array([written(a, b) for a, b in zip(whole[:-1], pieces[:-1], strict=True)]),
                pa.array([written(a, b) for a, b in zip(whole2, pieces2, strict=True)]),
                pa.array(likeness(pieces[:-1], pieces2, (whole[:-1] == whole2).all(axis=1))),
                pa.array(likeness(pieces[:-1], pieces[1:], (whole[:-1] == whole[1:]).all(axis=1))),
            ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

        for batch in batches:
            for doc_id, text, part, borrowed in zip(*(batch[c].to_pylist() for c in (
                    "doc_id", "text", "_range", "borrowed")), strict=True):
                if part != where:
                    if len(held) > 1:
                        yield result()
                    held, where, size, closed = [], part, 0, False
                if closed:
                    continue
                held.append((doc_id, text))
                size, closed = size + len(text), borrowed
                if size >= SLICE_CHARS and len(held) > 1:
                    yield result()
                    held, size = held[-1:], 0
        if len(held) > 1:
            yield result()

    return in_order(copies, ["borrowed", "doc_id", "text"]).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
