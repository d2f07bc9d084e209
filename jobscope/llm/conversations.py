"""Repair chats so that user and assistant take turns, at the least cost.

A repaired conversation is an optional system message and then pairs of a user's
and an assistant's message. Messages can be kept, given the role that is due,
deleted, or inserted empty. Costs to the end of a conversation are a vector over
four states (nothing yet, or the role of the last message), and a message is a
min-plus matrix on that vector. Equal neighbours in role and fault form a run,
which binary powers of one matrix cross in a few steps. The choices are then read
off message by message, with vectors inside a run from the same powers.

Rows of a conversation are only ever streamed in order, or joined by their number.
A task holds one conversation's runs, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.text import stream_rows
from jobscope.operators import materialize

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
_BLANKS = " \t\n\x0b\x0c\r"

#: States: nothing yet, then the role of the last message.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: The role due after each state.
_DUE = (_USER, _USER, _ASSISTANT, _USER)
_NEVER = float("inf")

Matrix = tuple[tuple[float, ...], ...]


def _then(first: Matrix, second: Matrix) -> Matrix:
    """The min-plus product: least costs over `first` and then `second`."""
    return tuple(tuple(min(row[k] + second[k][j] for k in _STATES) for j in _STATES) for row in first)


def _cross(matrix: Matrix, costs: tuple[float, ...]) -> tuple[float, ...]:
    """Least costs to the end before a step, from those after it."""
    return tuple(min(row[k] + costs[k] for k in _STATES) for row in matrix)


def _inserting() -> Matrix:
    """Costs of getting from one state to another by inserted messages."""
    rows = []
    for state in _STATES:
        row, cost = [_NEVER] * 4, 0
        while row[state] == _NEVER:
            row[state], state, cost = cost, _DUE[state], cost + INSERT
        rows.append(tuple(row))
    return tuple(rows)


_INSERTING = _inserting()
#: Costs behind the last message, where an assistant's message or none at all may stand last.
_END = tuple(min(row[_START], row[_ASSISTANT]) for row in _INSERTING)


def _edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """`(edit, cost, next state)` at a message in a state, in the order of their letters.

    A symbol is the initial of the role and that of the fault, or a space.
    """
    initial, fault = symbol
    out = [("D", DELETE, state), ("I", INSERT, _DUE[state])]
    if fault not in "bd":
        extra = TRUNCATED if fault == "t" else 0
        role = _INITIALS.get(initial)
        if role == _DUE[state] or (role, state) == (_SYSTEM, _START):
            out.append(("K", extra, role))
        out.append(("R", REROLE + extra, _DUE[state]))
    return out


@cache
def _power(symbol: str, exponent: int) -> Matrix:
    """The matrix of 2 ** exponent equal messages, with insertions before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _then(half, half)
    rows = []
    for state in _STATES:
        row = [_NEVER] * 4
        for edit, cost, after in _edits(symbol, state):
            if edit != "I":
                row[after] = min(row[after], cost)
        rows.append(tuple(row))
    return _then(_INSERTING, tuple(rows))


def _before_run(symbol: str, length: int, costs: tuple[float, ...]) -> tuple[float, ...]:
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = _cross(_power(symbol, exponent), costs)
    return costs


def _costs_after_each(symbol: str, length: int, costs: tuple[float, ...]) -> Iterator[tuple[float, ...]]:
    """The costs behind each message of a run, in order; `costs` are those behind the last."""
    todo = [(length, costs)]
    while todo:
        length, costs = todo.pop()
        if length == 1:
            yield costs
            continue
        half = (length - 1).bit_length() - 1
        todo += [(1 << half, costs), (length - (1 << half), _cross(_power(symbol, half), costs))]


def cheapest_edits(runs: list[tuple[str, int]]) -> Iterator[tuple[str, str | None, int]]:
    """`(edit, new role, cost)` in order for a conversation given as runs of (symbol, length).

    Edits are K(eep), R(erole), D(elete) and I(nsert); of equally cheap edits, those
    that spell the least string are taken.
    """
    behind = [_END]
    for symbol, length in reversed(runs):
        behind.append(_before_run(symbol, length, behind[-1]))
    behind.pop()
    state = _START
    for symbol, length in runs:
        for after in _costs_after_each(symbol, length, behind.pop()):
            before = _cross(_power(symbol, 0), after)
            edit = "I"
            while edit == "I":
                edit, cost, state = next(
                    (edit, cost, turn) for edit, cost, turn in _edits(symbol, state)
                    if cost + (before if edit == "I" else after)[turn] == before[state])
                yield edit, _ROLES[state] if edit in "IR" else None, cost
    while state not in (_START, _ASSISTANT):
        state = _DUE[state]
        yield "I", _ROLES[state], INSERT


def _ordered(df: DataFrame, key: str, order: str) -> DataFrame:
    """All rows of a key together and in order, for a task that streams them."""
    return df.repartition(F.col(key)).sortWithinPartitions(key, order)


def number_messages(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """`conversation, n, turn, role, text, last, digest, illegal, new_turn`, numbered from 1 in each conversation.

    `last` is the last character that is not blank, `digest` that of role and text.
    `illegal` marks a role that cannot follow the one before it, `new_turn` the first
    message of a turn.
    """
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"))
    order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initials = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    return rows.select(
        "*", F.row_number().over(order).alias("n"),
        F.right(F.rtrim("text", F.lit(_BLANKS)), F.lit(1)).alias("last"),
        F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)).alias("digest"),
        F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))


def with_faults(numbered: DataFrame) -> DataFrame:
    """`numbered` messages without their texts, with the first `fault` of each: `blank`, `duplicate`, `truncated` or null."""
    earlier = F.row_number().over(Window.partitionBy("conversation", "digest").orderBy("n")) > 1
    fault = (F.when(F.col("last") == "", "blank").when(earlier, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return numbered.select(
        "conversation", "n", "turn", F.substring("role", 1, 1).alias("initial"), "illegal", "new_turn", fault.alias("fault"))


def choose_edits(faults: DataFrame) -> DataFrame:
    """`conversation, step, edit, new_role, cost, n`: the cheapest edits of every conversation; `n` is null for insertions."""
    symbol = F.concat(F.rpad("initial", 1, " "), F.coalesce(F.substring("fault", 1, 1), F.lit(" ")))

    def choose(rows):
        for conversation, own in groupby(rows, itemgetter(0)):
            runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(own, itemgetter(2))]
            n = 0
            for step, (edit, role, cost) in enumerate(cheapest_edits(runs), 1):
                n += edit != "I"
                yield conversation, step, edit, role, cost, None if edit == "I" else n

    key = faults.schema["conversation"].dataType.simpleString()
    return stream_rows(_ordered(faults.select("conversation", "n", symbol), "conversation", "n"),
                       f"conversation {key}, step int, edit string, new_role string, cost int, n int", choose)


def repair_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The edited messages, and a summary of the faults found.

    The first table is `<conversation>, step, edit, role, text, cost`, one row per
    edit in order: K(ept), R(eroled), D(eleted, as it was) or I(nserted, empty).
    Blank and repeated messages are always deleted. The second is `<conversation>,
    gaps, blank, duplicate, truncated, illegal`, one row per conversation: missing
    turns, messages by their first fault, and messages whose role cannot follow the
    one before.

    Messages go by turn, nulls first, and within one turn by role and text. A null
    role or text counts as one space; null conversations are one conversation. Other
    columns are ignored; an empty table gives empty results.
    """
    numbered = materialize(number_messages(messages, conversation, turn, role, text), "messages")
    faults = materialize(with_faults(numbered), "faults")
    edits = choose_edits(faults).alias("e")
    said = numbered.select("conversation", "n", "role", "text").alias("m")
    same = F.col("e.conversation").eqNullSafe(F.col("m.conversation")) & (F.col("e.n") == F.col("m.n"))
    edited = edits.join(said, same, "left").select(
        F.col("e.conversation").alias(conversation), "step", "edit", F.coalesce("new_role", "m.role").alias("role"),
        F.coalesce("m.text", F.lit("")).alias("text"), "cost")
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    summary = faults.groupBy(F.col("conversation").alias(conversation)).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).alias("gaps"),
        *counts, F.count_if("illegal").alias("illegal"))
    return edited, summary


def conversation_digests(edited: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """`<conversation>, cost, audit, repaired_sha256` of edited messages, one row per conversation.

    `audit` spells the edits in order. The digest is that of the messages left, as
    `role:text` lines; texts are hashed as they stream by.
    """

    def digest(rows):
        for key, own in groupby(rows, itemgetter(0)):
            audit, total, left, between = [], 0, hashlib.sha256(), ""
            for _, _, edit, role, text, cost in own:
                if edit != "D":
                    left.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                audit.append(edit)
                total += cost
            yield key, total, "".join(audit), left.hexdigest()

    key = edited.schema[conversation].dataType.simpleString()
    columns = edited.select(conversation, "step", "edit", "role", "text", "cost")
    return stream_rows(_ordered(columns, conversation, "step"),
                       f"`{conversation}` {key}, cost long, audit string, repaired_sha256 string", digest)


def repair_report(messages: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and digest of its repair."""
    edited, summary = repair_conversations(messages, conversation)
    digests = conversation_digests(edited, conversation).withColumnRenamed(conversation, "_of")
    return summary.join(digests, summary[conversation].eqNullSafe(F.col("_of"))).drop("_of")
