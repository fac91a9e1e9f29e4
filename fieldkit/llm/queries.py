"""The jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from fieldkit.llm import collocations, decontamination, fingerprints, id_files, line_dedup, near_dedup, packing, quality, repeated_text, secret_scan, surrogates, web_archive
from fieldkit.session import table_path
from fieldkit.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"

SURROGATE_KEY_CONF = "spark.fieldkit.surrogateKey"


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the corpus as entropy-coded token ids and check each document's ids from the files."""
    folder = table_path(spark, "corpus_ids")
    id_files.write_ids(read_table(spark, base, "documents"), folder, tokenizer_path(), end_id=2)
    return id_files.read_ids(spark, folder, {"ids_crc32": ("long", id_files.checksum)})


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Pack the corpus into training sequences of at most 2048 ids."""
    return packing.pack(read_table(spark, base, "documents"), tokenizer_path(), end_id=1)


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and a half-replaced version of it, and compare them."""
    return fingerprints.fingerprint_edits(read_table(spark, base, "documents"))


def secrets_found(spark: SparkSession, base: str) -> DataFrame:
    """Find credentials in every document, by pattern and by inferred format."""
    return secret_scan.scan(read_table(spark, base, "documents"))


def lines_deduplicated(spark: SparkSession, base: str) -> DataFrame:
    """Cut lines that repeat an earlier line of the corpus, exactly or nearly, from every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Give every document the class of its equal and near-equal documents."""
    return near_dedup.near_classes(read_table(spark, base, "documents"))


def repeated_text_removed(spark: SparkSession, base: str) -> DataFrame:
    """Cut every 50-byte string that an earlier document has from every document."""
    return repeated_text.cut_repeats(read_table(spark, base, "documents")).drop("kept")


def personal_data_replaced(spark: SparkSession, base: str) -> DataFrame:
    """Replace personal data in every document by made-up values of the same format.

    The key is read from ``spark.fieldkit.surrogateKey``; unset, one is drawn for this
    run alone, and nobody can trace its surrogates.
    """
    key = spark.conf.get(SURROGATE_KEY_CONF, None) or secrets.token_hex(16)
    return surrogates.replaced(read_table(spark, base, "documents").select("doc_id", "text"), key)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """List the documents that hold a benchmark passage, with the passage."""
    return decontamination.leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Give every document its perplexity under a model of trusted text, and whether it is kept."""
    return quality.judged(read_table(spark, base, "documents"), read_table(spark, base, "labels"))


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """List each language's phrases that hold together most closely."""
    return collocations.collocations(read_table(spark, base, "documents"))


def pages_archived(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages as WARC archives with an index, look every page up in it, and read it back."""
    folder, pages = table_path(spark, "web_archive"), read_table(spark, base, "pages")
    web_archive.write_archives(pages, folder)
    found = web_archive.look_up(spark, folder, pages.select("url", "page_id").distinct())
    return web_archive.read_captures(spark, folder, found).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
