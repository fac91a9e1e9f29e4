"""Corpora of token ids as entropy-coded files.

``write_ids`` encodes texts, counts every id of the corpus, builds one canonical
Huffman code with a longest code word, and writes the ids in ascending document
order. The folder then holds two Parquet tables:

* ``codebook``: one row, the code length of every id (0: unused). Canonical codes
  follow from the lengths alone.
* ``blocks``: one row per block of about 131,000 ids. ``payload`` is the bit
  stream, ``checkpoints`` the bit offset of every 64th id, ``doc_ids`` and
  ``lengths`` the documents in it. A block needs no other block to be read.

A reader decodes all checkpoints of a block side by side through one lookup table
of the longest code word's size.

Null or empty texts hold the end id alone; a null document id sorts first;
repeated rows are kept, ordered by their ids; other columns are ignored.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldkit.llm.ordering import in_order, with_range
from fieldkit.llm.token_ids import few_rows_a_batch, text_slices, worker_encoder
from fieldkit.session import write_table

LONGEST_CODE = 18
BLOCK_IDS = 1 << 17
CHECKPOINT_IDS = 64


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits, by package-merge; 0 where the count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), "u1")
    if len(used) > 2 ** longest:
        raise ValueError(f"{len(used)} ids do not fit codes of {longest} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype("i8")
    merged, levels = np.empty(0, "i8"), []
    for _ in range(longest):
        both = np.concatenate([leaves, merged])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(leaves))
        both = both[rank]
        merged = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take, bits = 2 * len(used) - 2, np.zeros(len(used), "u1")
    for is_leaf in reversed(levels):
        k = int(is_leaf[:take].sum())
        bits[:k] += 1
        take = 2 * (take - k)
    lengths[used] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Code words: shorter first, then by id, each the previous one plus one."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    sizes = lengths[order].astype("u8")
    longest = int(sizes.max(initial=1))
    steps = np.uint64(1) << (np.uint64(longest) - sizes)
    starts = np.concatenate([[0], np.cumsum(steps)[:-1]]).astype("u8")
    codes = np.zeros(len(lengths), "u8")
    codes[order] = starts >> (np.uint64(longest) - sizes)
    return codes


def pack_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bit stream, and the bit offset of every ``CHECKPOINT_IDS``-th id."""
    sizes = lengths.astype("i8")
    aligned = codes << (64 - np.maximum(sizes, 1)).astype("u8")
    size = sizes[ids]
    ends = np.cumsum(size)
    at = ends - size
    words = np.zeros(int(ends[-1]) // 64 + 2, "u8")
    first, inside, code = at >> 6, (at & 63).astype("u8"), aligned[ids]
    heads = np.flatnonzero(np.diff(first, prepend=-1))
    words[first[heads]] = np.bitwise_or.reduceat(code >> inside, heads)
    # A code that runs over the end of a word is the last to start in it.
    lasts = np.append(heads[1:], len(ids)) - 1
    over = lasts[(ends[lasts] - 1) >> 6 > first[lasts]]
    words[first[over] + 1] |= code[over] << (np.uint64(64) - inside[over])
    return words.astype(">u8").tobytes()[: (int(ends[-1]) + 7) // 8], at[::CHECKPOINT_IDS]


def lookup(lengths: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The longest code, and the id and code length for every bit string of that size."""
    longest = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = 1 << (longest - lengths[order].astype("i8"))
    ids, sizes = np.zeros(1 << longest, "u4"), np.ones(1 << longest, "i8")
    ids[: spans.sum()] = np.repeat(order, spans)
    sizes[: spans.sum()] = np.repeat(lengths[order], spans)
    return longest, ids, sizes


def unpack_bits(payload: bytes, checkpoints: np.ndarray, n: int, table: tuple) -> np.ndarray:
    longest, ids, sizes = table
    # The 32 bits from every byte on: enough for a code that starts anywhere in the byte.
    runs = np.ndarray(len(payload) + 1, ">u4", payload + bytes(4), 0, (1,)).astype("u4")
    at, top, rest = checkpoints.astype("i8"), len(payload), np.uint32(32 - longest)
    out = np.empty((CHECKPOINT_IDS, len(at)), "u4")
    for step in range(min(CHECKPOINT_IDS, n)):
        key = (runs[np.minimum(at >> 3, top)] << (at & 7).astype("u4")) >> rest
        out[step] = ids[key]
        at = at + sizes[key]
    return out.T.reshape(-1)[:n]


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, _range, n ids and the zstd-compressed ids of each text, the end id last.

    The first row of every slice also has the slice's count of each id, in ``counts``."""

    def run(batches):
        encoder, squeeze = worker_encoder(tokenizer), zstandard.ZstdCompressor(level=1)
        end = np.array([end_id], "<u4")
        narrow = "<u2" if len(encoder.spaced) <= 1 << 16 and end_id < 1 << 16 else "<u4"
        for batch in batches:
            for part, texts in text_slices(batch):
                ids = [np.concatenate([x, end]) for x in encoder.encode(texts)]
                counts = np.bincount(np.concatenate(ids)).astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], part["_range"], pa.array([len(x) for x in ids], pa.int64()),
                    pa.array([squeeze.compress(x.astype(narrow).tobytes()) for x in ids], pa.binary()),
                    pa.array([np.dtype(narrow).itemsize] * len(ids), pa.int32()),
                    pa.array([counts, *[None] * (len(ids) - 1)], pa.binary()),
                ], ["doc_id", "_range", "n", "ids", "width", "counts"])

    rows = with_range(few_rows_a_batch(docs).select(F.col("doc_id").cast("long"), "text"), "doc_id")
    return rows.mapInArrow(run, "doc_id long, _range int, n long, ids binary, width int, counts binary")


def _plain(ids: bytes, width: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(ids), f"<u{width}")


def id_counts(rows: DataFrame) -> np.ndarray:
    """How often each id occurs; the driver gets one number per vocabulary entry."""

    def run(batches):
        total = np.zeros(1, "i8")
        for batch in batches:
            for counts in batch["counts"].to_pylist():
                part = np.frombuffer(counts, "<u4").astype("i8")
                if len(part) > len(total):
                    part, total = total, part
                total[: len(part)] += part
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    found = rows.select("counts").where("counts is not null").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, "i8")
    counts[found["id"].to_numpy("i8")] = found["n"].to_numpy("i8")
    return counts


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every text of ``docs`` (doc_id, text) to ``folder``."""
    spark = docs.sparkSession
    rows = write_table(encoded(docs, tokenizer, end_id), spark, "token_ids")
    lengths = code_lengths(id_counts(rows))
    codes = canonical_codes(lengths)

    def run(batches):
        held, total, where, number = [], 0, None, 0

        def block():
            ids = np.concatenate([x for _, x in held])
            payload, points = pack_bits(ids, lengths, codes)
            return pa.RecordBatch.from_pylist([{
                "part": where, "block": number, "n_ids": total, "doc_ids": [d for d, _ in held],
                "lengths": [len(x) for _, x in held], "checkpoints": points.tolist(), "payload": payload,
            }], schema=layout)

        for batch in batches:
            for doc_id, part, ids, width in zip(*(batch[c].to_pylist() for c in ("doc_id", "_range", "ids", "width")), strict=True):
                if held and (part != where or total >= BLOCK_IDS):
                    yield block()
                    number += 1
                    held, total = [], 0
                where = part
                held.append((doc_id, _plain(ids, width)))
                total += len(held[-1][1])
        if held:
            yield block()

    layout = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())), ("payload", pa.binary())])
    blocks = in_order(rows, ["doc_id", "ids"]).select("doc_id", "_range", "ids", "width").mapInArrow(
        run, "part int, block long, n_ids long, doc_ids array<long>, lengths array<long>, checkpoints array<long>, payload binary")
    blocks.write.parquet(f"{folder}/blocks")
    spark.createDataFrame([(bytearray(lengths.tobytes()),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codebook")


def read_ids(spark: SparkSession, folder: str, per_document: dict | None = None) -> DataFrame:
    """Decode the files: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``per_document`` maps further names to (Spark type, function of the ids); given,
    those replace the column of ids.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/codebook").first()["lengths"], "u1")
    blocks = spark.read.parquet(f"{folder}/blocks")
    # One row per range, of which there are as many as shuffle partitions.
    ranges = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "before_part", F.sum("n").over(Window.orderBy("part")) - F.col("n")).drop("n")
    sizes = blocks.select("part", "block", "n_ids").withColumn(
        "in_part", F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")).drop("n_ids")
    placed = blocks.join(sizes.join(F.broadcast(ranges), "part").select(
        "part", "block", (F.col("before_part") + F.col("in_part")).alias("start")), ["part", "block"])
    made = per_document or {"ids": ("array<long>", lambda x: x.astype("i8"))}

    def run(batches):
        table = lookup(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, docs, points, payload, n, start = (batch[c][row] for c in (
                    "doc_ids", "lengths", "checkpoints", "payload", "n_ids", "start"))
                ids = unpack_bits(payload.as_py(), points.values.to_numpy(), n.as_py(), table)
                sizes_ = docs.values.to_numpy()
                ends = np.cumsum(sizes_)
                each = [ids[a:b] for a, b in zip(ends - sizes_, ends, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(ends - sizes_ + start.as_py(), pa.int64()), pa.array(sizes_, pa.int64()),
                    *(pa.array([f(x) for x in each]) for _, f in made.values()),
                ], ["doc_id", "start", "n_tokens", *made])

    schema = ", ".join(["doc_id long", "start long", "n_tokens long", *(f"{k} {t}" for k, (t, _) in made.items())])
    return placed.select("doc_ids", "lengths", "checkpoints", "payload", "n_ids", "start").mapInArrow(run, schema)


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
