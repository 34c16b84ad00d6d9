"""Repairing conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation has no turns, or an optional system turn and then user and assistant turns
in alternation, ending with the assistant.  The cheapest edits are found by dynamic programming
over the turns.  A conversation's turns lie in chunks, which are worked on in parallel.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.llm.arrays import bounded
from tradeflow.session import cut_lineage

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYSTEM, USER, ASSISTANT, OTHER = range(4)
KINDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# What the repaired turns so far end with.  NOTHING and AFTER_ASSISTANT are complete conversations.
NOTHING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
REROLE, INSERT, DELETE, LEAVE_TRUNCATED = 3, 3, 4, 3
# Cost of completing a conversation after its last turn, by what it ends with.
END = (0, 2 * INSERT, INSERT, 0)
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def next_role(state: int) -> tuple[str, int]:
    """The only role that an inserted or changed turn can have, and what follows from it."""
    return ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)


def actions(rest: tuple[int, ...], kind: int, fault: int, state: int) -> list[tuple[str, int, int]]:
    """Ways to deal with the next turn, in order of their letters: letter, cost, state after it.

    ``rest`` is the cost of everything after the turn, by state.
    """
    ways = [("D", DELETE, state)]
    if fault < DUPLICATE:
        more = LEAVE_TRUNCATED if fault == TRUNCATED else 0
        after = next_role(state)[1]
        if kind == SYSTEM and state == NOTHING:
            ways.append(("K", more, AFTER_SYSTEM))
        elif (kind, after) in ((USER, AFTER_USER), (ASSISTANT, AFTER_ASSISTANT)):
            ways.append(("K", more, after))
        ways.append(("R", REROLE + more, after))
    return [(letter, cost + rest[to], to) for letter, cost, to in ways]


@lru_cache(maxsize=1 << 16)
def before(rest: tuple[int, ...], kind: int, fault: int) -> tuple[int, ...]:
    """Cost by state of a turn and all after it; turns may be inserted before it."""
    costs = [min(cost for _, cost, _ in actions(rest, kind, fault, state)) for state in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[next_role(state)[1]]) for state, c in enumerate(costs)]
    return tuple(costs)


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The same costs less their smallest: vectors that differ only by a constant become equal."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def deal(rest: tuple[int, ...], kind: int, fault: int, state: int) -> tuple[str, int]:
    """Letters of the cheapest edits up to and with the next turn, the least in ASCII, and the state after."""
    letters = ""
    costs = before(rest, kind, fault)
    while True:
        ways = {letter: to for letter, cost, to in actions(rest, kind, fault, state) if cost == costs[state]}
        after = next_role(state)[1]
        if INSERT + costs[after] == costs[state]:
            ways["I"] = after
        letter = min(ways)
        letters, state = letters + letter, ways[letter]
        if letter != "I":
            return letters, state


def backward(codes: list[tuple[int, int]], end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs after each turn, given those after the last; the first entry is before the first turn."""
    found = [end]
    for kind, fault in reversed(codes):
        found.append(level(before(found[-1], kind, fault)))
    return found[::-1]


def describe(roles: list[str], texts: list[str], seen: set[bytes]) -> list[tuple[int, int]]:
    """Kind and first fault of every turn of a chunk; ``seen`` has digests of turns of earlier chunks."""
    codes, here = [], set()
    for role, text in zip(roles, texts, strict=True):
        known = (role, text) in here or bool(seen) and digest(role, text) in seen
        here.add((role, text))
        said = text.rstrip(WHITE_SPACE)
        fault = BLANK if not said else DUPLICATE if known else FINE if said[-1] in ".!?" else TRUNCATED
        codes.append((KINDS.get(role[:1], OTHER), fault))
    return codes


def digest(role: str, text: str) -> bytes:
    return hashlib.md5(f"{len(role)}:{role}{text}".encode(), usedforsecurity=False).digest()


def trace(codes: list[tuple[int, int]], end: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """Letters of every turn's edits from ``state`` on (and of those after the last), and the state after."""
    rest = backward(codes, end)[1:]
    edits = []
    for (kind, fault), after in zip(codes, rest, strict=True):
        letters, state = deal(after, kind, fault, state)
        edits.append(letters)
    if last:
        edits.append("I" * (END[state] // INSERT))
        state = AFTER_ASSISTANT if edits[-1] else state
    return edits, state


def carry_out(edits: list[str], roles: list[str], texts: list[str], codes: list[tuple[int, int]],
              state: int) -> tuple[int, list[str]]:
    """Cost of the edits, and the repaired turns as lines of ``role:text``."""
    cost, lines = 0, []
    for place, letters in enumerate(edits):
        for letter in letters:
            if letter == "D":
                cost += DELETE
                continue
            role, after = next_role(state)
            if letter == "I":
                cost += INSERT
                lines.append(f"{role}:")
            else:
                kind, fault = codes[place]
                cost += (REROLE if letter == "R" else 0) + (LEAVE_TRUNCATED if fault == TRUNCATED else 0)
                if letter == "K":
                    role, after = roles[place], AFTER_SYSTEM if kind == SYSTEM else after
                lines.append(f"{role}:{texts[place]}")
            state = after
    return cost, lines


def in_chunks(turns: DataFrame) -> DataFrame:
    """Turns in order, as one row for each run of one conversation in a batch of bounded size.

    ``chunk`` rises with the order.  ``open`` marks runs at the edge of a batch, whose conversation
    may go on in another chunk; all others are whole.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in bounded(batches):
            if not len(batch):
                continue
            column = batch.column("conv_id")
            same = pa.array(column.to_pylist()) if pa.types.is_null(column.type) else column
            codes = same.dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])
            ends = pa.array(np.append(starts, len(batch)).astype(np.int32))
            edge = np.zeros(len(starts), bool)
            edge[[0, -1]] = True
            yield pa.RecordBatch.from_arrays(
                [column.take(pa.array(starts)), pa.array(number + np.arange(len(starts))), pa.array(edge),
                 pa.ListArray.from_arrays(ends, batch.column("role")),
                 pa.ListArray.from_arrays(ends, batch.column("text"))], ["conv_id", "chunk", "open", "roles", "texts"])
            number += len(starts)

    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    # The last key parts equal turns, of which one conversation can have very many.
    order = ["conv_id", "turn", "role", F.md5("text"), F.xxhash64(F.monotonically_increasing_id())]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return given.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "role", "text").mapInArrow(
        run, f"conv_id {kind}, chunk long, open boolean, roles array<string>, texts array<string>")


def turns_seen(chunks: DataFrame) -> DataFrame:
    """For each chunk, ``seen``: digests of its turns that an earlier chunk of the conversation has."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = list({digest(*turn) for turn in zip(row["roles"], row["texts"], strict=True)})
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["conv_id"]] * len(found), batch.column("conv_id").type),
                     pa.array([row["chunk"]] * len(found), pa.int64()), pa.array(found, pa.binary())],
                    ["conv_id", "chunk", "turn"])

    kind = chunks.schema["conv_id"].dataType.simpleString()
    turns = chunks.mapInArrow(run, f"conv_id {kind}, chunk long, turn binary")
    first = turns.groupBy(F.col("conv_id").alias("of"), F.col("turn").alias("said")).agg(
        F.min("chunk").alias("first"), F.count("*").alias("chunks")).where("chunks > 1")
    again = turns.join(first, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("said")))
    return again.where("chunk > first").groupBy("chunk").agg(F.collect_list("turn").alias("seen"))


def chunk_costs(chunks: DataFrame) -> DataFrame:
    """For each chunk, ``end``: what completing the conversation costs after it, by state, less a constant.

    All chunks start from a guess: that their conversation ends with them.  Then those whose guess
    differs from the costs found before the next chunk, by more than a constant, are run again, until
    none is left.  Few turns usually suffice to make costs independent of what follows, so few runs do.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for codes, end in zip(batch.column("codes").to_pylist(), batch.column("end").to_pylist(), strict=True):
                found.append(backward([(c >> 2, c & 3) for c in codes], tuple(end))[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))],
                                             [*batch.schema.names, "start"])

    columns = [f"{f.name} {f.dataType.simpleString()}" for f in chunks.schema]
    schema = ", ".join([*columns, "end array<int>", "start array<int>"])
    last = F.array(*map(F.lit, END))
    state = cut_lineage(chunks.withColumn("end", last).mapInArrow(run, schema))
    following = Window.partitionBy("conv_id").orderBy("chunk")
    while True:
        known = state.withColumn("due", F.coalesce(F.lead("start").over(following), last))
        known = cut_lineage(known)
        again = known.where("due <> end")
        if again.isEmpty():
            return state.drop("start")
        rerun = again.select(*chunks.columns, F.col("due").alias("end")).mapInArrow(run, schema)
        state = cut_lineage(known.where("due = end").drop("due").union(rerun))


def chunk_starts(chunks: DataFrame) -> DataFrame:
    """For each chunk, ``state``: what the repaired turns before it end with; ``last``: none follows.

    Every chunk says where it leads from each state; the small steps are then followed in order.
    """
    def steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for codes, end in zip(batch.column("codes").to_pylist(), batch.column("end").to_pylist(), strict=True):
                turns = [(c >> 2, c & 3) for c in codes]
                found.append([trace(turns, tuple(end), state, False)[1] for state in range(4)])
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chunk"),
                                              pa.array(found, pa.list_(pa.int32()))], ["conv_id", "chunk", "leads"])

    def follow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, state = None, NOTHING
        for batch in batches:
            states = []
            for row in batch.to_pylist():
                if at != (row["conv_id"],):
                    at, state = (row["conv_id"],), NOTHING
                states.append(state)
                state = row["leads"][state]
            yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(states, pa.int32()), batch.column("last")],
                                             ["chunk", "state", "last"])

    kind = chunks.schema["conv_id"].dataType.simpleString()
    led = chunks.select("conv_id", "chunk", "codes", "end").mapInArrow(
        steps, f"conv_id {kind}, chunk long, leads array<int>")
    following = Window.partitionBy("conv_id").orderBy("chunk")
    ordered = led.withColumn("last", F.lead("chunk").over(following).isNull())
    return ordered.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(
        follow, "chunk long, state int, last boolean")


def repair_chunks(chunks: DataFrame) -> DataFrame:
    """Repair chunks for which everything before and after them is known."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                roles, texts = row["roles"], row["texts"]
                codes = describe(roles, texts, set(row["seen"] or ()))
                edits, _ = trace(codes, tuple(row["end"]), row["state"], row["last"])
                cost, lines = carry_out(edits, roles, texts, codes, row["state"])
                kinds, faults = [k for k, _ in codes], [f for _, f in codes]
                illegal = sum(pair not in LEGAL for pair in zip(kinds, kinds[1:], strict=False))
                rows.append({"conv_id": row["conv_id"], "chunk": row["chunk"], "first": kinds[0], "final": kinds[-1],
                             "blank": faults.count(BLANK), "duplicate": faults.count(DUPLICATE),
                             "truncated": faults.count(TRUNCATED), "illegal": illegal, "cost": cost,
                             "audit": "".join(edits), "repaired": "\n".join(lines)})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                [("conv_id", batch.column("conv_id").type), ("chunk", pa.int64()), ("first", pa.int32()), ("final", pa.int32()),
                 *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired", pa.string())]))

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.mapInArrow(run, f"conv_id {kind}, chunk long, first int, final int, "
                             + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired string")


def join_chunks(chunks: DataFrame) -> DataFrame:
    """One row for each conversation from its repaired chunks, which lie in order in one partition."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, kind = None, None
        for batch in batches:
            done, kind = [], batch.column("conv_id").type
            for row in batch.to_pylist():
                if held is None or held["conv_id"] != row["conv_id"]:
                    done += [] if held is None else [finished(held)]
                    held = {"conv_id": row["conv_id"], "hash": hashlib.sha256(), "some": False, "audits": [],
                            "final": None} | dict.fromkeys(COUNTS, 0)
                for name in COUNTS:
                    held[name] += row[name]
                held["illegal"] += held["final"] is not None and (held["final"], row["first"]) not in LEGAL
                held["final"] = row["final"]
                held["audits"].append(row["audit"])
                if row["repaired"]:
                    held["hash"].update((("\n" if held["some"] else "") + row["repaired"]).encode())
                    held["some"] = True
            if done:
                yield as_batch(done, kind)
        if held is not None:
            yield as_batch([finished(held)], kind)

    def finished(held: dict) -> dict:
        return {"conv_id": held["conv_id"], **{c: held[c] for c in COUNTS}, "audit": "".join(held["audits"]),
                "repaired_sha256": held["hash"].hexdigest()}

    def as_batch(rows: list[dict], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("conv_id", kind), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
                             + ", audit string, repaired_sha256 string")


def repaired_pieces(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired chunks of conversations that lie in one chunk, and of those that may have several.

    ``repaired`` has a chunk's turns as lines of ``role:text``.
    """
    chunks = cut_lineage(in_chunks(turns))
    alone = chunks.where(~F.col("open")).drop("open").select(
        "*", F.lit(None).cast("array<binary>").alias("seen"), F.array(*map(F.lit, END)).alias("end"),
        F.lit(NOTHING).alias("state"), F.lit(True).alias("last"))
    shared = chunks.where("open").drop("open")
    shared = shared.join(turns_seen(shared), "chunk", "left").select("conv_id", "chunk", "roles", "texts", "seen")
    shared = cut_lineage(shared)

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [bytes(k << 2 | f for k, f in describe(r["roles"], r["texts"], set(r["seen"] or ())))
                     for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("chunk"), pa.array(codes, pa.binary())],
                                             ["conv_id", "chunk", "codes"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    costs = chunk_costs(shared.mapInArrow(code, f"conv_id {kind}, chunk long, codes binary"))
    known = costs.select("chunk", "end").join(chunk_starts(costs), "chunk")
    return repair_chunks(alone), repair_chunks(shared.join(known, "chunk"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first; equal ones in order of role.  Each has at most
    one fault: blank, duplicate (an earlier turn has its role and text) or truncated (it does not
    end with ``.``, ``!`` or ``?``).  Keeping a turn is free, giving it the role of user or assistant
    costs 3, deleting it 4, inserting an empty one 3, and leaving a truncated one 3 more.  Blank and
    duplicate turns must go.

    Returns for each conversation: conv_id, ``gaps`` (numbers missing between its turns), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles do not follow each other),
    ``cost``, ``audit`` (the edits in order, as K, R, D and I; the least in ASCII of the cheapest) and
    ``repaired_sha256`` of the repaired turns, as lines of ``role:text``.

    Long conversations are split over many tasks; only their hash is computed in one pass, which
    holds one chunk at a time.  A null role or text is a space, rows with a null conv_id are one
    conversation, repeated rows are duplicates, other columns are ignored, and an empty table gives
    no rows.
    """
    alone, shared = repaired_pieces(turns)
    whole = join_chunks(shared.repartition("conv_id").sortWithinPartitions("conv_id", "chunk"))
    found = reduce(DataFrame.union, [join_chunks(alone), whole])
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    numbers = numbers.withColumnRenamed("conv_id", "of")
    return found.join(numbers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "gaps", *COUNTS, "audit", "repaired_sha256")
