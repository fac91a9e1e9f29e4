"""Conversations brought into the form system? (user assistant)+ by the cheapest edits.

Every turn is kept, given another role or deleted, and empty turns may be inserted.
Blank and repeated turns must go; keeping a truncated one costs as much as an insertion.
Among the cheapest repairs, the one whose edit initials (its audit) come first in ASCII
order is taken.

A state is the initial of the last role said. One pass over each conversation, last
turn first, finds the cost of finishing it from every state. With these costs, a pass
from the first turn on knows which edits lie on a cheapest repair: they are arcs between
nodes (turn, state). Nodes are ranked by their arcs' initials; no two arcs of a node have
the same one, so ranks of audits of length one already tell the least arc, and longer
lengths, each a power of two, only double its pointer. The doubled pointers mark the
nodes of the least path from the first turn's node.

Both passes stream: a task holds one batch of turns at a time, however long a
conversation is, and texts are shuffled once.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldkit.session import write_table

#: Which role initials may follow each state, and the states a conversation may end in.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
#: Roles that an edit may give.
ROLES = {"u": "user", "a": "assistant"}
STATES = list(FOLLOWS)
EDITS = "DIKR"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
TRUNCATED_COST = 5
FINE, TRUNCATED, DUPLICATE, BLANK, END = range(5)
FAULTS = [None, "truncated", "duplicate", "blank", None]
SPACE = " \t\n\x0b\x0c\r"
FAR = 200


def arcs(state: int, initial: str, fault: int):
    """(edit, cost, next state) of every edit of one turn; the end of a conversation is a turn that costs nothing."""
    may = FOLLOWS[STATES[state]]
    if fault == END:
        return [("", 0, state)] if STATES[state] in ENDS else []
    found = [("D", COST["D"], state)]
    if fault in (FINE, TRUNCATED):
        extra = TRUNCATED_COST if fault else 0
        found += [("K", COST["K"] + extra, STATES.index(initial))] if initial and initial in may else []
        found += [("R", COST["R"] + extra, STATES.index(r)) for r in ROLES if r in may]
    return found


def inserts(state: int):
    return [("I", COST["I"], STATES.index(r)) for r in ROLES if r in FOLLOWS[STATES[state]]]


@cache
def costs_before(after: tuple[int, ...], initial: str, fault: int) -> tuple[int, ...]:
    """Least cost from each state to the end of the conversation, given the costs after this turn.

    Costs are relative to the cheapest state, so few different tuples occur."""
    best = [min((c + after[q] for _, c, q in arcs(s, initial, fault)), default=FAR) for s in range(len(STATES))]
    for _ in STATES:
        best = [min([best[s], *(c + best[q] for _, c, q in inserts(s))]) for s in range(len(STATES))]
    return tuple(c - min(best) for c in best)


def marked(conversations: DataFrame) -> DataFrame:
    """Turns with their initial, fault and digest; ``fault`` knows repeats of earlier turns, but not copies of one turn."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    end = F.right(F.rtrim(text, F.lit(SPACE)), F.lit(1))
    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"),
        F.md5(F.concat(role, F.lit("\0"), text)).alias("digest"), end.alias("end"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = rows.groupBy("conv_id", "digest").agg(F.count("digest").alias("n"), F.min(place).alias("first")).where("n > 1")
    # As a table of known size: Spark broadcasts it if small, and else splits what is skewed.
    repeated = write_table(repeated, conversations.sparkSession, "repeated_turns").select(
        F.col("conv_id").alias("of"), F.col("digest").alias("seen"), "first")
    joined = rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("seen")), "left")
    fault = F.when(F.col("end") == "", BLANK).when(place > F.col("first"), DUPLICATE).when(
        ~F.col("end").isin(".", "!", "?"), TRUNCATED).otherwise(FINE)
    return joined.select("conv_id", "turn", "role", "text", "digest", fault.alias("fault"))


def _backwards(batches):
    """Turns from the last to the first, each with ``after``, the packed costs behind it, and ``left``, the turns behind it.

    An end row goes before each last turn. Of equal turns the last ones are repeats, so
    every turn waits for the one before it."""
    conversation, costs, left, held, out = (), (), 0, None, []

    def add(copy: bool) -> None:
        nonlocal conversation, costs, left
        conv_id, turn, role, text, _, fault = held
        if conv_id != conversation:
            conversation, left = conv_id, 0
            out.append((conv_id, None, "", "", END, 0, 0))
            costs = costs_before((0,) * len(STATES), "", END)
        left += 1
        fault = DUPLICATE if copy and fault != BLANK else fault
        out.append((conv_id, turn, role, text, fault, sum(c << 8 * i for i, c in enumerate(costs)), left))
        costs = costs_before(costs, role[:1] if role[:1] in FOLLOWS else "", fault)

    def batch_of() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)

    names = ["conv_id", "turn", "role", "text", "fault", "after", "left"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()]
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held:
                add(copy=(held[0], held[1], held[4]) == (row[0], row[1], row[4]))
            held = row
        if out:
            yield batch_of()
            out = []
    if held:
        add(copy=False)
        yield batch_of()


def _tables() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Cost and next state of every edit by fault, initial (the last place: any other) and state."""
    shape = (len(FAULTS), len(STATES) + 1, len(STATES))
    found = {e: (np.full(shape, 2 * FAR), np.zeros(shape, "i8")) for e in ["", *EDITS]}
    for fault, initial, state in np.ndindex(*shape):
        name = [*STATES, ""][initial]
        for edit, cost, to in arcs(state, name, fault) + inserts(state):
            found[edit][0][fault, initial, state], found[edit][1][fault, initial, state] = cost, to
    return found


def least_path(faults: np.ndarray, initials: np.ndarray, after: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Turn number, edit and next state of every edit on the least cheapest path, and the state behind it.

    Conversations follow each other: from the end of one the path goes on at the start of the next."""
    tables, n, width = _tables(), len(faults), len(STATES)
    cost = {e: c[faults, initials] for e, (c, _) in tables.items()}
    to = {e: t[faults, initials] for e, (_, t) in tables.items()}
    row = np.arange(n)[:, None]
    through = {e: cost[e] + after[row, to[e]] for e in cost if e != "I"}
    best = np.minimum.reduce(list(through.values()))
    for _ in STATES:
        through["I"] = cost["I"] + best[row, to["I"]]
        best = np.minimum(best, through["I"])
    # The first initial, in ASCII order, of an arc that keeps to the least cost.
    edits = ["", *EDITS]
    rank = np.argmax([through[e] == best for e in edits], axis=0)
    head = np.stack([(row + (e != "I")) * width + to[e] * bool(e) for e in edits])
    state = np.take_along_axis(np.stack([to[e] for e in edits]), rank[None], 0)[0].ravel()
    jump = np.concatenate([np.take_along_axis(head, rank[None], 0)[0].ravel(), n * width + np.arange(width)])
    path = np.array([start])
    while path[-1] < n * width:
        path = np.concatenate([path, jump[path]])
        jump = jump[jump]
    inside = path[path < n * width]
    return inside // width, rank.ravel()[inside], state[inside], int(path[len(inside)]) - n * width


def _forwards(batches):
    state = 0
    letters = np.array(["", *EDITS], object)
    for batch in batches:
        faults, packed = batch["fault"].to_numpy(), batch["after"].to_numpy()
        roles, texts = np.array(batch["role"].to_pylist(), object), np.array(batch["text"].to_pylist(), object)
        initials = np.array([STATES.index(r[:1]) if r[:1] and r[:1] in FOLLOWS else len(STATES) for r in roles], "i8")
        after = packed[:, None] >> 8 * np.arange(len(STATES)) & 255
        at, edit, to, state = least_path(faults, initials, after, state)
        real = edit > 0
        at, edit, to = at[real], letters[edit[real]], to[real]
        given = np.array([ROLES.get(s) for s in STATES], object)[to]
        new, kept, gone = edit == "I", edit == "K", edit == "D"
        cost = np.array([COST[e] for e in edit], "i8") + np.where((faults[at] == TRUNCATED) & ~new & ~gone, TRUNCATED_COST, 0)
        none = lambda values, where: pa.array(values, mask=where)
        yield pa.RecordBatch.from_arrays([
            batch["conv_id"].take(pa.array(at)), none(batch["turn"].to_numpy(zero_copy_only=False)[at], new | batch["turn"].is_null().to_numpy(zero_copy_only=False)[at]).cast(pa.int64()),
            pa.array(edit, pa.string()), pa.array([None if i else FAULTS[f] for i, f in zip(new, faults[at], strict=True)], pa.string()),
            pa.array([None if i else r for i, r in zip(new, roles[at], strict=True)], pa.string()),
            pa.array(np.where(gone, None, np.where(kept, roles[at], given)), pa.string()),
            pa.array(np.where(gone, None, np.where(new, "", texts[at])), pa.string()), pa.array(cost),
        ], ["conv_id", "turn", "edit", "fault", "said", "role", "text", "cost"])


def repairs(conversations: DataFrame) -> DataFrame:
    """Every edit of ``conversations`` (conv_id, turn, role, text), in order, all edits of a conversation in one partition.

    Returns conv_id, turn (null where inserted), edit (K keep, R another role, D delete,
    I insert), fault (blank, duplicate or truncated), said (the role before), role and
    text (after the edit; null where deleted) and cost. Turns without a number come
    first, turns of one number follow by role and text. A null role or text counts as
    one space, null ids are one conversation, and other columns are ignored.
    """
    order = [F.desc("conv_id"), F.desc("turn"), F.desc("role"), F.desc("text")]
    latest_first = marked(conversations).repartition("conv_id").sortWithinPartitions(*order)
    behind = latest_first.mapInArrow(_backwards, "conv_id long, turn long, role string, text string, fault int, after long, left long")
    return behind.sortWithinPartitions("conv_id", F.desc("left")).mapInArrow(
        _forwards, "conv_id long, turn long, edit string, fault string, said string, role string, text string, cost long")


def _summed(batches):
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    conversation, done = (), []
    count, audit, turns, said, text = {}, [], [], None, None

    def close():
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        done.append((conversation, gaps, *(count[k] for k in names[2:7]), "".join(audit), text.hexdigest()))

    for batch in batches:
        for conv_id, turn, edit, fault, before, role, words, cost in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if conv_id != conversation:
                if text:
                    close()
                conversation, count, audit, turns, said, text, newline = conv_id, dict.fromkeys(names[2:7], 0), [], [], None, hashlib.sha256(), ""
            audit.append(edit)
            count["cost"] += cost
            if fault:
                count[fault] += 1
            if edit != "I":
                count["illegal"] += said is not None and said + before[:1] not in ("su", "ua", "au")
                said = before[:1]
                if turn is not None:
                    turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            if edit != "D":
                text.update(f"{newline}{role}:{words}".encode("utf-8", "surrogatepass"))
                newline = "\n"
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
            done.clear()
    if text:
        close()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)


def reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a hash of the repaired text.

    gaps counts missing turn numbers, illegal the neighbouring turns whose roles may not
    follow each other; repaired_sha256 is of ``role:text`` lines. See ``repairs`` for odd rows.
    """
    return repairs(conversations).mapInArrow(
        _summed, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
