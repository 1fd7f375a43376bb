"""Repairing the structure of damaged conversations at least cost.

A well-formed conversation is empty, or an optional system turn followed by one
or more pairs of a user and an assistant turn.  A generalised LR parser reads the
turns and tries every edit at once: keep a turn, give it another role, delete it,
or insert an empty one.  Its alternatives are stacks that share their lower cells;
stacks with equal tops have the same future here, so only the cheapest is kept,
and of equally cheap ones the one whose edits come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.llm.runs import whole_groups
from lodgewise.llm.stored import stored

# The LR automaton of: conversation = nothing | pairs | system pairs; pairs = user assistant | pairs user assistant.
START = 0
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 6, (4, "u"): 6, (6, "a"): 7}
REDUCE = {5: 2, 7: 3}            # state with a finished rule: symbols that the rule replaces by pairs
GOTO_PAIRS = {0: 3, 1: 4}
ACCEPT = {0, 3, 4}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1               # for a truncated turn that stays
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\x0b\f\r"
LEGAL_PAIRS = ("su", "ua", "au")


class Stack(NamedTuple):
    """One alternative: its cost, its edits' place in the alphabet among all alternatives, and what is new since."""

    cost: int
    place: int
    new: str
    cells: tuple                 # (state, cells below)
    edits: tuple | None          # (edits, earlier edits)


def push(cells: tuple, role: str) -> tuple | None:
    """The cells after reading a role, with finished rules replaced; None if the grammar forbids it."""
    state = SHIFT.get((cells[0], role))
    if state is None:
        return None
    cells = (state, cells)
    while cells[0] in REDUCE:
        for _ in range(REDUCE[cells[0]]):
            cells = cells[1]
        cells = (GOTO_PAIRS[cells[0]], cells)
    return cells


def _merge(tops: dict[int, Stack], stack: Stack) -> bool:
    """Keep the better of two stacks with equal tops; tell whether it is the new one."""
    held = tops.get(stack.cells[0])
    if held is not None and held[:3] <= stack[:3]:
        return False
    tops[stack.cells[0]] = stack
    return True


def _with_insertions(tops: dict[int, Stack]) -> dict[int, Stack]:
    tops, waiting = dict(tops), list(tops.values())
    while waiting:
        stack = waiting.pop()
        for role in ROLES:
            if cells := push(stack.cells, role):
                longer = stack._replace(cost=stack.cost + COST[INSERT], new=stack.new + INSERT, cells=cells)
                if _merge(tops, longer):
                    waiting.append(longer)
    return tops


def cheapest_edits(turns: Iterator[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost and its edits for turns given as (role's initial, must be deleted, is truncated).

    Alternatives that have read the same turns end in an edit of the last one,
    so none begins another, and comparing their places and what is new compares
    their whole edits.
    """
    tops = {START: Stack(0, 0, "", (START, None), None)}
    for initial, doomed, truncated in turns:
        after: dict[int, Stack] = {}
        for stack in _with_insertions(tops).values():
            _merge(after, stack._replace(cost=stack.cost + COST[DELETE], new=stack.new + DELETE))
            if doomed:
                continue
            for edit, role in ((KEEP, initial), (REROLE, "u"), (REROLE, "a")):
                if cells := push(stack.cells, role):
                    cost = stack.cost + COST[edit] + truncated * TRUNCATED_COST
                    _merge(after, stack._replace(cost=cost, new=stack.new + edit, cells=cells))
        ordered = sorted(after.values(), key=lambda s: (s.place, s.new))
        tops = {s.cells[0]: Stack(s.cost, i, "", s.cells, (s.new, s.edits)) for i, s in enumerate(ordered)}
    best = min(s for state, s in _with_insertions(tops).items() if state in ACCEPT)
    parts, edits = [best.new], best.edits
    while edits:
        parts.append(edits[0])
        edits = edits[1]
    return best.cost, "".join(reversed(parts))


def number_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, n, turn, role, text, fault, ...) with turns numbered from 1 in order and each turn's first fault.

    Turns are ordered by ``turn`` (missing first), then role and text.  Faults:
    ``blank`` (nothing but white space), ``duplicate`` (role and text of an
    earlier turn), ``truncated`` (the last character ends no sentence).  A
    missing role or text is empty; turns without a conversation are left out.
    """
    rows = turns.where(F.col(key).isNotNull()).select(
        F.col(key).alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("key").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(order), initial)
    numbered = rows.select(
        "*", F.row_number().over(order).cast("long").alias("n"), (~pair.isin(*LEGAL_PAIRS)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
    earlier = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("n")) > 1
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    return numbered.withColumn("fault", F.when(said == "", "blank").when(earlier, "duplicate")
                               .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))


def plan_edits(numbered: DataFrame) -> DataFrame:
    """(key, step, edit, n, role) for every edit in order; inserted turns have no ``n``, kept ones no new ``role``.

    Only the roles' initials and the faults travel, and they are read
    conversation by conversation, so long texts take no room here.
    """
    rows = numbered.select("key", "n", F.substring("role", 1, 1).alias("initial"),
                           F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False)).alias("doomed"),
                           F.coalesce(F.col("fault") == "truncated", F.lit(False)).alias("truncated"))
    kind = rows.schema["key"].dataType.simpleString()

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cuts in whole_groups(batches, ["key"]):
            keys, numbers = rows["key"].to_list(), rows["n"].to_list()
            turns = list(zip(rows["initial"], rows["doomed"], rows["truncated"], strict=True))
            out = []
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                at, last = a, ""
                for step, edit in enumerate(cheapest_edits(turns[a:b])[1]):
                    role = None
                    if edit in (REROLE, INSERT):
                        last = "a" if last == "u" else "u"
                        role = ROLES[last]
                    elif edit == KEEP:
                        last = turns[at][0]
                    out.append((keys[a], step, edit, None if edit == INSERT else numbers[at], role))
                    at += edit != INSERT
            yield pd.DataFrame(out, columns=["key", "step", "edit", "n", "role"]).astype({"n": "Int64"})

    # these rows are small but take time, so they are dealt to a fixed number of tasks, not by their bytes
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(tasks, "key").sortWithinPartitions("key", "n")
            .mapInPandas(plan, f"key {kind}, step long, edit string, n long, role string"))


def repair(numbered: DataFrame) -> DataFrame:
    """(key, step, edit, role, text, fault) for every edit of numbered turns, in order of ``step``.

    The rows other than deletions are the repaired conversation.
    """
    texts = numbered.select("key", "n", F.col("role").alias("old_role"), "text", "fault")
    return plan_edits(numbered).join(texts, ["key", "n"], "left").select(
        "key", "step", "edit", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault")


def _digest(repaired: DataFrame) -> DataFrame:
    """(key, audit, repaired_sha256): the edits' initials, and a hash of ``role:text`` lines, read one turn at a time."""
    kind = repaired.schema["key"].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, edits, lines, digest = None, [], 0, hashlib.sha256()
        for batch in batches:
            done = []
            for key, edit, role, text in zip(batch["key"], batch["edit"], batch["role"], batch["text"], strict=True):
                if key != current:
                    if edits:
                        done.append((current, "".join(edits), digest.hexdigest()))
                    current, edits, lines, digest = key, [], 0, hashlib.sha256()
                edits.append(edit)
                if edit != DELETE:
                    digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                    lines += 1
            yield pd.DataFrame(done, columns=["key", "audit", "repaired_sha256"])
        if edits:
            yield pd.DataFrame({"key": [current], "audit": ["".join(edits)], "repaired_sha256": [digest.hexdigest()]})

    return (repaired.select("key", "step", "edit", "role", "text").repartition("key").sortWithinPartitions("key", "step")
            .mapInPandas(read, f"key {kind}, audit string, repaired_sha256 string"))


def report_repairs(turns: DataFrame, conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    ``turns`` holds the key, turn, role and text; ``conversations`` the keys to
    report, also of conversations without any turn left.  Returns per key:
    ``gaps`` (numbers missing between the first and the last turn), turns by
    first fault, ``illegal`` (neighbours whose roles may not follow each other),
    ``cost``, ``audit`` (the edits' initials) and the hash of the repaired
    conversation.  A conversation without turns has zeros and an empty repair.
    """
    numbered = stored(number_turns(turns, key), "numbered-turns")

    def count(condition: Column) -> Column:
        return F.count_if(condition)

    faults = numbered.groupBy("key").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count(F.col("new_turn")), F.lit(0)).cast("long").alias("gaps"),
        *(count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
        count(F.col("illegal")).alias("illegal"))
    repaired = stored(repair(numbered), "repaired-turns")
    price = F.element_at(F.create_map(*(F.lit(x) for item in COST.items() for x in item)), F.col("edit"))
    extra = F.when((F.col("edit") != DELETE) & (F.col("fault") == "truncated"), TRUNCATED_COST).otherwise(0)
    costs = repaired.groupBy("key").agg(F.sum(price + extra).alias("cost"))
    found = faults.join(costs, "key").join(_digest(repaired), "key")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    keys = conversations.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    return keys.join(found, "key", "left").select(
        F.col("key").alias(key), *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
