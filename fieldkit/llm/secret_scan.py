"""Secrets in texts: known patterns, and strings formatted like the credentials those found.

Three patterns find credentials by their context or prefix: a value assigned to a
name such as ``token``, an access key id, a long hexadecimal string. What they find
labels a bounded sample of values; ordinary long tokens make a second sample. An
automaton is inferred from each, and every other long token of every text is scored
by both: one that the credentials' automaton finds more likely, by ``MARGIN``, is a
secret too. Automata read character classes, so they learn lengths, prefixes and
separators rather than single values.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.llm.automata import Automaton
from fieldkit.llm.token_ids import few_rows_a_batch, text_slices

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{16,}")
#: At most so many values of each sample reach the driver to infer an automaton.
SAMPLE = 1000
#: Longest value that an automaton learns from.
LONGEST_EXAMPLE = 256
#: One in so many ordinary tokens may enter the sample.
THINNED = 64
#: Character classes that a token is taken to be drawn from where there are no ordinary ones.
CLASSES = 8
#: Log-likelihood ratio from which a token counts as a credential.
MARGIN = 5.0


def symbols(token: str) -> str:
    """Character classes: tokens of digits or of one case's hex digits use one symbol throughout."""
    if token.isdigit():
        return "n" * len(token)
    if re.search("[0-9]", token) and re.fullmatch("[0-9a-f]+|[0-9A-F]+", token):
        return ("x" if token.islower() else "X") * len(token)
    return re.sub("[0-9]", "d", re.sub("[a-z]", "l", re.sub("[A-Z]", "u", token)))


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of what the three patterns find, by start, then kind."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def other_tokens(text: str, known: list[tuple[int, int, int, str]]):
    """(start, end, token) of long tokens that touch no known span."""
    for m in TOKEN.finditer(text):
        if not any(m.start() < end and start < m.end() for start, _, end, _ in known):
            yield m.start(), m.end(), m[0]


def examples(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Bounded samples of credentials and of ordinary tokens, chosen by hash over all texts."""

    def run(batches):
        for _, texts in (part for batch in batches for part in text_slices(batch)):
            found = set()
            for text in texts:
                known = known_spans(text)
                found |= {(True, v) for _, _, _, v in known if len(v) <= LONGEST_EXAMPLE}
                found |= {(False, t) for _, _, t in other_tokens(text, known)
                          if len(t) <= LONGEST_EXAMPLE and zlib.crc32(t.encode()) % THINNED == 0}
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in found], pa.bool_()), pa.array([b for _, b in found], pa.string())],
                                             ["secret", "value"])

    values = docs.select("text").mapInArrow(run, "secret boolean, value string").distinct()
    return tuple(
        [r["value"] for r in values.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()]
        for secret in (True, False))


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every text of ``docs`` (doc_id, text), one row per document.

    n_assign, n_access and n_hex count the patterns' matches, base_sha256 digests
    them, spans lists them with those the automata add (kind:start:end in code
    points, end exclusive, by start), n_format counts the additions. Null and empty
    texts have none; repeated rows and null ids are kept; other columns are ignored.
    """
    docs = few_rows_a_batch(docs).select("doc_id", "text")
    secret, plain = examples(docs)
    like = Automaton([symbols(v) for v in secret]) if secret else None
    unlike = Automaton([symbols(v) for v in plain]) if plain else None

    def formatted(token: str) -> bool:
        if like is None:
            return False
        shape = symbols(token)
        other = unlike.log_likelihood(shape) if unlike else -len(shape) * math.log(CLASSES)
        return like.log_likelihood(shape) - other > MARGIN

    def run(batches):
        for batch, texts in (part for batch in batches for part in text_slices(batch)):
            out = []
            for text in texts:
                known = known_spans(text)
                base = [(a, k, b) for a, k, b, _ in known]
                more = [(a, 3, b) for a, b, t in other_tokens(text, known) if formatted(t)]
                n = Counter(k for _, k, _ in base)
                out.append((n[0], n[1], n[2], hashlib.sha256(written(base).encode()).hexdigest(), written(sorted(base + more)), len(more)))
            columns = list(zip(*out, strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_format"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
                                "n_hex long, base_sha256 string, spans string, n_format long")
