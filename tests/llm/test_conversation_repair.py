import hashlib
import itertools
import random
import re

from llm.made_up import no_rows
from pyspark.sql import functions as F

from fieldkit.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, fault int, left int"


def plain(rows):
    """The report of one conversation's ordered (turn, role, text) rows, from all repairs of growing cost."""
    seen, faults = set(), []
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0d]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))

    def with_inserts(table):
        # Every way to insert up to four turns; costs and audits are compared at the end.
        out = list(table)
        for _ in range(4):
            table = [(shown + r, c + 5, a + "I", lines + (f"{name}:",)) for shown, c, a, lines in table for r, name in (("u", "user"), ("a", "assistant"))
                     if re.fullmatch(r"s?(ua)*u?", shown + r)]
            out += table
        return out

    paths = [("", 0, "", ())]
    for (_, role, text), fault in zip(rows, faults, strict=True):
        more = []
        for shown, c, a, lines in with_inserts(paths):
            more.append((shown, c + 2, a + "D", lines))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                for edit, name, price in [("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)]:
                    if re.fullmatch(r"s?(ua)*u?", shown + name[:1]) and name[:1]:
                        more.append((shown + name[:1], c + price + extra, a + edit, lines + (f"{name}:{text}",)))
        limit = min(c for _, c, _, _ in more) + 12
        paths = [p for p in more if p[1] <= limit]
    ended = [(c, a, lines) for shown, c, a, lines in with_inserts(paths) if re.fullmatch(r"(s?(ua)+)?", shown)]
    cost, audit, lines = min(ended)
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(rows)]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def check(spark, rows):
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.reports(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)).collect()}
    order = sorted(((c, t, r or " ", " " if x is None else x) for c, t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2], r[3]))
    assert found == {c: plain([r[1:] for r in group]) for c, group in itertools.groupby(order, key=lambda r: r[0])}


def test_repairs_equal_a_search_of_all(spark):
    # Made-up turns: few texts and roles, so every fault is frequent.
    rng = random.Random(4)
    rows = [(c, t if rng.random() < 0.9 else rng.choice([None, 2]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]),
             rng.choice(["Yes.", "No", "Why? ", "\x0b ", "", None, f"Text {t}.", f"Cut {t}", f"é {t}!\n", f"Fine {t}."]))
            for c in range(150) for t in range(rng.randint(1, 6))]
    check(spark, rows + [(None, 1, "user", "Hi."), (None, None, None, None)] + rows[:20])


def test_one_long_conversation_streams(spark):
    # Made-up turns of a conversation much longer than a batch, one role wrong in the middle.
    n = 30_000
    turns = spark.range(n).select(F.lit(7).alias("conv_id"), F.col("id").alias("turn"), F.when((F.col("id") % 2 == 0) | (F.col("id") == 15_001), "user").otherwise(
        "assistant").alias("role"), F.concat(F.lit("Text "), "id", F.lit(".")).alias("text"))
    row = conversation_repair.reports(turns).first()
    assert row["audit"] == "K" * 15_001 + "R" + "K" * (n - 15_002) and row["cost"] == 1 and row["illegal"] == 2
    lines = "\n".join(f"{'user' if i % 2 == 0 else 'assistant'}:Text {i}." for i in range(n))
    assert row["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_no_conversations(spark):
    empty = no_rows(spark).select(F.col("doc_id").alias("conv_id"), F.col("doc_id").alias("turn"), F.col("lang").alias("role"), "text")
    assert conversation_repair.reports(empty).count() == 0
