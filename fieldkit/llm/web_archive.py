"""Web pages as WARC archives with a two-level capture index.

``write_archives`` writes every page as a gzip member of its own, so one record can be
read without the rest of its file. A payload that an earlier page has too becomes a
revisit record, which names that page instead of holding the payload again.

The index holds one line per capture, sorted by the URL with its host reversed, so
pages of one site and of its subdomains lie together. Lines are cut into compressed
blocks, and a sparse directory keeps each block's first key. A lookup searches the
directory, then one block, and then reads the record's own bytes.

Files go through Arrow's file systems (local and shared folders, HDFS, S3, GCS). Their
names carry the attempt that wrote them, and only rows of successful tasks name files,
so what a lost executor leaves behind is never read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from bisect import bisect_left
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkit.llm.ordering import shuffle_partitions
from fieldkit.llm.token_ids import few_rows_a_batch
from fieldkit.session import write_table

#: Shorter payloads are written again, since a revisit record would hardly be smaller.
LEAST_SHARED = 100
ARCHIVE_BYTES = 1_000_000_000
BLOCK_LINES = 3000
#: Neighbouring records are read together up to this size.
READ_BYTES = 8_000_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:x-page:"
URL_MARKS = "!#$%&'()*+,/:;=?@[]~"

CAPTURE = "key string, page_id long, file string, offset long, length long"
ENTRY = "part int, key string, page_id long, file string, offset long, length long"


def _files(folder: str) -> tuple[FileSystem, str]:
    """Arrow's file system and path for a folder named as Spark names it."""
    folder = re.sub("^file:/+", "/", folder)
    if "://" not in folder:
        return FileSystem.from_uri(f"file://{quote(folder)}")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def url_key(url: Column) -> Column:
    """The URL as a sort key: host in lower case and reversed, then path and query."""
    rest = F.substring_index(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://", ""), "#", 1)
    host = F.lower(F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*", 0), r"^.*@|:[0-9]*$", ""))
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(path == "", "/").otherwise(path))
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def _ordinal(page_id: int | None) -> int:
    return 0 if page_id is None else page_id + 2 ** 63 + 1


def record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = lambda lines: dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def _with_first(pages: DataFrame) -> DataFrame:
    """Pages with the digest of their payload and, where an earlier page has the same, that page."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy(F.col("digest").alias("of")).agg(
        F.count("html").alias("n"), F.min("page_id").alias("first"), F.min_by("url", "page_id").alias("first_url")).where("n > 1").drop("n")
    # As a table of known size: Spark broadcasts it if small, and else splits what is skewed.
    shared = write_table(shared, pages.sparkSession, "shared_payloads")
    later = F.col("first").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") > F.col("first")))
    return rows.join(shared, F.col("digest") == F.col("of"), "left").select(
        "page_id", "url", "html", "digest", F.when(later, F.col("first")).alias("first"), "first_url")


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files and their index to ``folder``.

    Of equal payloads of 100 bytes or more, the page with the least id holds it (all of
    them, if its row is repeated) and the others revisit it. A null html is empty, a null
    url is left out of the record, and other columns are ignored.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archive(batches):
        files, root = _files(folder)
        context = TaskContext.get()
        name, number, out, at = f"{context.partitionId():06d}-{context.taskAttemptId()}", 0, None, 0
        for batch in batches:
            payloads = batch["html"].cast(pa.binary())
            found = []
            for page_id, url, payload, digest, first, first_url in zip(
                    batch["page_id"].to_pylist(), batch["url"].to_pylist(), payloads, *(batch[c].to_pylist() for c in (
                        "digest", "first", "first_url")), strict=True):
                if out is None or at > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    file, number, at = f"archives/{name}-{number}.warc.gz", number + 1, 0
                    files.create_dir(f"{root}/archives")
                    out = files.open_output_stream(f"{root}/{file}", compression=None)
                payload = payload.as_py()
                headers = {"WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>", "WARC-Date": date}
                if url is not None:
                    headers["WARC-Target-URI"] = quote(url, safe=URL_MARKS)
                headers |= {"WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http;msgtype=response"}
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                if first is None:
                    made = record("response", headers, http + payload)
                else:
                    headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{PAGE}{first}>"}
                    if first_url is not None:
                        headers["WARC-Refers-To-Target-URI"] = quote(first_url, safe=URL_MARKS)
                    made = record("revisit", headers, http)
                member = gzip.compress(made, 6, mtime=0)
                out.write(member)
                found.append((file, at, len(member)))
                at += len(member)
            if found:
                yield pa.RecordBatch.from_arrays([batch["key"], batch["page_id"], *map(pa.array, zip(*found, strict=True))],
                                                 ["key", "page_id", "file", "offset", "length"])
        if out:
            out.close()

    rows = few_rows_a_batch(_with_first(pages)).withColumn("key", url_key(F.col("url")))
    captures = write_table(rows.mapInArrow(archive, CAPTURE), spark, "captures")

    def index(batches):
        files, root = _files(folder)
        context = TaskContext.get()
        part, out, held, at = context.partitionId(), None, [], 0
        file = f"index/{part:06d}-{context.taskAttemptId()}.gz"

        def block():
            nonlocal at
            lines = "".join(f"{key} {_ordinal(page):020d} {name} {start} {size}\n" for key, page, name, start, size in held)
            member = gzip.compress(lines.encode(), 6, mtime=0)
            out.write(member)
            entry = {"part": part, "key": held[0][0], "page_id": held[0][1], "file": file, "offset": at, "length": len(member)}
            at += len(member)
            held.clear()
            return pa.RecordBatch.from_pylist([entry], schema=layout)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    files.create_dir(f"{root}/index")
                    out = files.open_output_stream(f"{root}/{file}", compression=None)
                held.append(row)
                if len(held) == BLOCK_LINES:
                    yield block()
        if held:
            yield block()
        if out:
            out.close()

    layout = pa.schema([("part", pa.int32()), ("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()),
                        ("offset", pa.int64()), ("length", pa.int64())])
    ordered = captures.repartitionByRange(shuffle_partitions(captures), "key", "page_id").sortWithinPartitions("key", "page_id")
    ordered.mapInArrow(index, ENTRY).write.parquet(f"{folder}/directory")


def look_up(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """Where the captures of ``wanted`` (url, page_id) lie: key, page_id, file, offset and length.

    Captures that the archives don't have give no row; a capture wanted twice gives two.
    """
    directory = spark.read.parquet(f"{folder}/directory")
    # One row per index file, of which there are as many as shuffle partitions.
    tops = sorted((r["key"], _ordinal(r["page_id"]), r["part"]) for r in directory.groupBy("part").agg(
        F.min(F.struct("key", "page_id")).alias("first")).select("part", "first.*").collect())

    def route(batches):
        for batch in batches:
            keys = zip(batch["key"].to_pylist(), map(_ordinal, batch["page_id"].to_pylist()), strict=True)
            parts = [tops[max(0, bisect_left(tops, (*k, 2 ** 31)) - 1)][2] for k in keys]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), batch["key"], batch["page_id"]], ["part", "key", "page_id"])

    def search(batches):
        files, root = _files(folder)
        part, firsts, blocks, read, lines = None, [], [], None, []
        for batch in batches:
            found = []
            for in_part, key, page_id, file, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if in_part != part:
                    part, firsts, blocks, read = in_part, [], [], None
                place = (key, _ordinal(page_id))
                if file:
                    firsts.append(place)
                    blocks.append((file, offset, length))
                    continue
                at = max(0, bisect_left(firsts, place) - 1)
                while at < len(blocks) and firsts[at] <= place:
                    if read != at:
                        name, start, size = blocks[at]
                        with files.open_input_file(f"{root}/{name}") as index:
                            text = gzip.decompress(index.read_at(size, start)).decode()
                        lines = [(k, int(p), *rest) for k, p, *rest in (x.split(" ") for x in text.split("\n")[:-1])]
                        read = at
                    here = bisect_left(lines, place)
                    while here < len(lines) and lines[here][:2] == place:
                        found.append((key, page_id, lines[here][2], int(lines[here][3]), int(lines[here][4])))
                        here += 1
                    at += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (
                    pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()), strict=True)], ["key", "page_id", "file", "offset", "length"])

    if not tops:
        return spark.createDataFrame([], CAPTURE)
    keys = wanted.select(url_key(F.col("url")).alias("key"), F.col("page_id").cast("long"))
    routed = keys.mapInArrow(route, "part int, key string, page_id long").selectExpr("*", "null file", "null offset", "null length")
    both = directory.union(routed.select(directory.columns)).repartition(shuffle_partitions(keys), "part")
    return both.sortWithinPartitions("part", F.col("file").isNull(), "key", "page_id").mapInArrow(search, CAPTURE)


def read_captures(spark: SparkSession, folder: str, captures: DataFrame) -> DataFrame:
    """The records at ``captures`` (file, offset, length), read in the order of the files.

    Returns page_id, url, record_type, refers_to (the page that a revisit names),
    payload_bytes and payload_digest (of the full payload, also for revisits) and payload
    (null for revisits).
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    page = lambda uri: int(uri[len(PAGE) + 1: -1]) if uri and len(uri) > len(PAGE) + 2 else None

    def row(raw: bytes):
        warc, http, payload = parsed(raw)
        digest, kind = warc["WARC-Payload-Digest"].removeprefix("sha256:"), warc["WARC-Type"]
        if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
        return (page(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), kind, page(warc.get("WARC-Refers-To")),
                int(http["Content-Length"]), digest, payload if kind == "response" else None)

    def run(batches):
        files, root = _files(folder)
        name, source = None, None
        for batch in batches:
            file, offset, length = batch["file"].to_pylist(), batch["offset"].to_numpy(), batch["length"].to_numpy()
            ends = offset + length
            i = 0
            while i < len(file):
                j = i + 1
                while j < len(file) and file[j] == file[i] and offset[j] == ends[j - 1] and ends[j] - offset[i] <= READ_BYTES:
                    j += 1
                if file[i] != name:
                    name, source = file[i], files.open_input_file(f"{root}/{file[i]}")
                raw = source.read_at(int(ends[j - 1] - offset[i]), int(offset[i]))
                rows = [row(gzip.decompress(raw[a: a + n])) for a, n in zip((offset[i:j] - offset[i]).tolist(), length[i:j].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                i = j

    ordered = captures.select("file", "offset", "length").repartitionByRange(shuffle_partitions(captures), "file", "offset")
    return ordered.sortWithinPartitions("file", "offset").mapInArrow(run, schema)
