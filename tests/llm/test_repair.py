"""Conversation repair against an exhaustive search."""

import hashlib
import itertools
import random
import re

from lodgewise.llm import repair

GAPS = [("", ""), ("u", "I"), ("a", "I"), ("ua", "II"), ("au", "II")]


def _cheapest(turns):
    """Least (cost, edits) over every way to edit the turns, with up to two insertions in a gap."""
    choices = [[("", "D", 3)] + ([] if doomed else [(initial, "K", cut), ("u", "R", 2 + cut), ("a", "R", 2 + cut)])
               for initial, doomed, cut in turns]
    best = None
    for edits in itertools.product(*choices):
        for gaps in itertools.product(GAPS, repeat=len(turns) + 1):
            parts = [gaps[0]] + [(e[0] + g[0], e[1] + g[1]) for e, g in zip(edits, gaps[1:], strict=True)]
            found = sum(e[2] for e in edits) + 2 * sum(len(g[1]) for g in gaps), "".join(p[1] for p in parts)
            if (best is None or found < best) and re.fullmatch("(s?(ua)+)?", "".join(p[0] for p in parts)):
                best = found
    return best


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(5)
    for _ in range(60):
        turns = [(draw.choice("suuaax"), draw.random() < .2, draw.random() < .2) for _ in range(draw.randint(0, 3))]
        assert repair.cheapest_edits(turns) == _cheapest(turns), turns


def test_a_long_conversation_is_read_in_one_pass():
    cost, audit = repair.cheapest_edits([("u", False, False)] * 20_000)
    assert (cost, audit) == (20_000, "KR" * 10_000)


def test_report(spark):
    # made-up conversations: a sound one, one with each fault, one with missing values, one without turns
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
            (2, 1, "user", "Tell me."), (2, 1, "user", "Tell me."), (2, 3, "assistant", "It is so"), (2, 6, "user", " \t"),
            (3, None, None, None), (3, 4, "assistant", "Yes. "), (None, 1, "user", "Lost.")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, n int").repartition(3)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, None)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.report_repairs(table, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (3, 1, 1, 1, 1, 7, "KDKD", sha("user:Tell me.", "assistant:It is so")),
        3: (0, 1, 0, 0, 1, 5, "DIK", sha("user:", "assistant:Yes. ")),
        4: (0, 0, 0, 0, 0, 0, "", sha()),
    }


def test_repaired_turns_keep_their_texts(spark):
    table = spark.createDataFrame([(7, 0, "user", "One."), (7, 1, "user", "Two."), (7, 2, "assistant", "Three.")],
                                  "conv_id long, turn long, role string, text string")
    turns = repair.repair(repair.number_turns(table)).orderBy("step").collect()
    assert [(t.edit, t.role, t.text) for t in turns] == [
        ("K", "user", "One."), ("I", "assistant", ""), ("K", "user", "Two."), ("K", "assistant", "Three.")]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.report_repairs(empty, empty).isEmpty()
