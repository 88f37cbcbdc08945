"""Conversation repair against a plain search through all edits."""

from __future__ import annotations

import itertools
import random

from tillroll.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, Position string"


def plain(letters: str) -> tuple[int, str]:
    """Least (cost, audit): all edits of each turn in order, with up to four insertions before and after."""
    best = {"": (0, "")}  # by the role written last

    def put(table, role, cost, audit):
        table[role] = min(table.get(role, (10 ** 9, "")), (cost, audit))

    def insert(table):
        for _ in range(4):
            for last, (cost, audit) in list(table.items()):
                put(table, "a" if last == "u" else "u", cost + 2, audit + "I")
        return table

    insert(best)
    for letter in letters:
        following = {}
        for last, (cost, audit) in best.items():
            then, extra = "a" if last == "u" else "u", int(letter.isupper())
            put(following, last, cost + 3, audit + "D")
            if letter != "-":
                put(following, then, cost + 2 + extra, audit + "R")
                if letter.lower() == then or (letter.lower() == "s" and last == ""):
                    put(following, letter.lower(), cost + extra, audit + "K")
        best = insert(following)
    return min(best[last] for last in ("", "a") if last in best)


def test_every_short_conversation():
    for letters in map("".join, itertools.chain.from_iterable(itertools.product("suaxUA-", repeat=n) for n in range(5))):
        assert conversations.cheapest_edits(letters) == plain(letters), letters


def test_long_conversations():
    rng = random.Random(9)
    for _ in range(300):
        letters = "".join(rng.choices("suaxSUAX-", k=rng.randint(10, 60)))
        assert conversations.cheapest_edits(letters) == plain(letters), letters


def test_reports_and_repaired_turns(spark):
    # Made-up chats with odd rows: gaps, NULL turns, roles and texts, repeats, cut-off texts.
    chats = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!\n"),
        (2, 0, "user", "One?"), (2, 3, "user", "Two?"), (2, 4, "assistant", "no end"), (2, 4, "assistant", "no end"),
        (3, None, "user", None), (3, 1, None, "Who?"), (3, 2, "assistant", "Me."),
        (None, 5, "assistant", "Alone."),
        (4, 1, "user", " \t"),
    ]
    turns = spark.createDataFrame([(*c, "clash") for c in chats], SCHEMA)
    reports = conversations.reports(turns)
    assert {r[0]: tuple(r)[1:] for r in reports.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 6, "KIKKD"),
        3: (0, 1, 0, 0, 2, 5, "DRK"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
        4: (0, 1, 0, 0, 0, 3, "D")}
    rows = conversations.repaired(turns, reports).orderBy("conv_id", "position").collect()
    assert [tuple(r) for r in rows] == [
        (None, 1, "I", "user", ""), (None, 2, "K", "assistant", "Alone."),
        (1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hi?"), (1, 3, "K", "assistant", "Hello!\n"),
        (2, 1, "K", "user", "One?"), (2, 2, "I", "assistant", ""), (2, 3, "K", "user", "Two?"), (2, 4, "K", "assistant", "no end"),
        (3, 1, "R", "user", "Who?"), (3, 2, "K", "assistant", "Me.")]


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repaired(none, conversations.reports(none)).count() == 0
