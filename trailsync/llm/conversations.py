"""Repair the structure of conversations with the cheapest edits.

A conversation is well formed if it is empty, or an optional system turn and
then pairs of a user's and an assistant's turn. Turns are dealt out by
conversation and sorted, and each task streams through its share. What it keeps
of a conversation is the state of a dynamic program, four costs, while turns
arrive; the way back through the edits, four bytes a turn, and the turns
themselves go to the task's own temporary file once they are many. So a
conversation of any length takes bounded memory, beyond its own result.
"""

from __future__ import annotations

import pickle
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

#: Costs of edits. Keeping a turn is free.
REROLE, DELETE, INSERT, TRUNCATED_TURN = 3, 4, 3, 3
WHITE = " \t\n\v\f\r"
#: Bytes of a conversation that a task keeps in memory before it writes them to disk.
IN_MEMORY = 16 << 20

FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
FAULTS = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

# What has been put out: nothing, a system turn, a turn of the user that awaits an answer, or complete pairs.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
#: The state after one more turn, by the initial of its role.
NEXT = {(EMPTY, "s"): SYSTEM, **{(state, "u"): ASKED for state in (EMPTY, SYSTEM, ANSWERED)}, (ASKED, "a"): ANSWERED}
NEVER = 1 << 30
#: A state that costs this much more than another can't win any more: two inserts and a deletion make up for all it may save.
HOPELESS = 2 * INSERT + DELETE
START = (0, NEVER, NEVER, NEVER), (0, 1, 2, 3)
EDITS = "DKR"


def insert(state: int) -> int:
    """The state after an inserted turn of the role that is due."""
    return ANSWERED if state == ASKED else ASKED


@cache
def step(costs: tuple, ranks: tuple, initial: str, fault: int) -> tuple[tuple, tuple, int, int]:
    """One turn: the new costs and ranks of the states, the cost that all have in common, and the way back.

    ``ranks`` order the states by the edits that led there. Edits that have
    used up the same turns and end with one of them never begin with each
    other, so this order outlasts whatever follows.
    """
    best: dict[int, tuple] = {}
    for before, cost in enumerate(costs):
        state = before
        for inserts in range(3):
            if cost >= NEVER:
                break
            edits = [("D", state, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                more = TRUNCATED_TURN * (fault == TRUNCATED)
                edits.append(("R", insert(state), REROLE + more))
                if (state, initial) in NEXT:
                    edits.append(("K", NEXT[state, initial], more))
            for letter, after, price in edits:
                way = (cost + price, ranks[before], "I" * inserts + letter, before)
                best[after] = min(best.get(after, way), way)
            state, cost = insert(state), cost + INSERT
    least = min(way[0] for way in best.values())
    best = {state: way for state, way in best.items() if way[0] - least <= HOPELESS}
    order = sorted(best, key=lambda state: best[state][1:3])
    back = sum((way[3] | len(way[2]) - 1 << 2 | EDITS.index(way[2][-1]) << 4) << 6 * state for state, way in best.items())
    new = tuple(best[state][0] - least if state in best else NEVER for state in range(4))
    return new, tuple(order.index(state) if state in best else 4 for state in range(4)), least, back


class Conversation:
    """One conversation, taken in turn by turn and then repaired."""

    def __init__(self, name: str | None):
        self.name = name
        self.costs, self.ranks = START
        self.cost = self.illegal = self.span = self.turns = 0
        self.faults = [0, 0, 0, 0]
        self.first = self.turn = self.initial = None
        self.back, self.rows = SpooledTemporaryFile(IN_MEMORY), SpooledTemporaryFile(IN_MEMORY)

    def add(self, rows: pd.DataFrame) -> None:
        """The next turns, in order."""
        rows = rows[~rows["lost"]]
        if rows.empty:
            return
        roles, back = rows["role"].tolist(), array("I")
        for turn, counts, role, fault in zip(rows["turn"].tolist(), rows["has_turn"].tolist(), roles, rows["fault"].tolist()):
            if counts and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            initial = role[:1]
            self.illegal += self.initial is not None and (self.initial, initial) not in PAIRS
            self.initial = initial
            self.faults[fault] += 1
            self.costs, self.ranks, cost, way = step(self.costs, self.ranks, initial if initial in ("s", "u", "a") else "", fault)
            self.cost += cost
            back.append(way)
        self.back.write(back.tobytes())
        pickle.dump((roles, rows["text"].tolist()), self.rows)

    def end(self) -> None:
        """Settle the edits: ``audit`` has their initials, ``cost`` their cost."""
        ends = [(self.costs[EMPTY], self.ranks[EMPTY], "", EMPTY)]
        for state in (SYSTEM, ASKED, ANSWERED):
            inserts = (ANSWERED - state) % 3 if state != SYSTEM else 2
            ends.append((self.costs[state] + INSERT * inserts, self.ranks[state], "I" * inserts, state))
        cost, _, tail, state = min(ends)
        self.cost += cost
        edits, left = [tail], self.back.tell()
        while left:
            size = min(left, 1 << 20)
            left -= size
            self.back.seek(left)
            for ways in reversed(array("I", self.back.read(size))):
                way = ways >> 6 * state & 63
                edits.append(EDITS[way >> 4] + "I" * (way >> 2 & 3))
                state = way & 3
        self.audit = "".join(edits)[::-1]

    def repaired(self) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of each turn of the repaired conversation."""
        self.rows.seek(0)
        held, state = self._held(), EMPTY
        for edit in self.audit:
            due = "assistant" if state == ASKED else "user"
            role, text = (due, "") if edit == "I" else next(held)
            if edit == "D":
                continue
            role = due if edit == "R" else role
            state = NEXT[state, role[0]]
            yield edit, role, text

    def _held(self) -> Iterator[tuple[str, str]]:
        while True:
            yield from zip(*pickle.load(self.rows))


def conversations(batches: Iterable[pd.DataFrame]) -> Iterator[Conversation]:
    """Each conversation of sorted rows, whole, wherever batches end."""
    open_one = None
    for batch in batches:
        new = batch["conversation"].ne(batch["conversation"].shift()) & ~(batch["conversation"].isna() & batch["conversation"].shift().isna())
        starts = [0, *(i for i in new.to_numpy().nonzero()[0].tolist() if i), len(batch)]
        for start, stop in zip(starts, starts[1:]):
            if start == stop:
                continue
            name = batch["conversation"].iat[start]
            if open_one is None or name != open_one.name:
                if open_one is not None:
                    open_one.end()
                    yield open_one
                open_one = Conversation(name)
            open_one.add(batch.iloc[start:stop])
    if open_one is not None:
        open_one.end()
        yield open_one


def sorted_turns(turns: DataFrame) -> DataFrame:
    """All turns, dealt out by conversation and in order, each with its first fault."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    lost = F.coalesce("lost", F.lit(False)) if "lost" in turns.columns else F.lit(False)
    # A prefix tells a missing id from every other.
    name = F.coalesce(F.concat(F.lit("+"), F.col("conv_id").cast("string")), F.lit("-"))
    rows = turns.select(name.alias("conversation"), "turn", role.alias("role"), text.alias("text"), lost.alias("lost"))
    rows = rows.repartition("conversation").withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    # The window keeps the rows where they are, as it only divides conversations further.
    again = F.row_number().over(Window.partitionBy("conversation", "lost", "role", "digest").orderBy("turn"))
    bare = F.rtrim("text", F.lit(WHITE))
    fault = (
        F.when(bare == "", BLANK)
        .when(F.col("again") > 1, DUPLICATE)
        .when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(FINE)
    )
    return (
        rows.withColumn("again", again)
        .withColumn("fault", fault)
        .sortWithinPartitions("conversation", "turn", "role", "text", "again")  # of equal rows the first one is no duplicate
        .select("conversation", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.col("turn").isNotNull().alias("has_turn"), "role", "text", "lost", "fault")
    )


def repair(turns: DataFrame, rows_of: Callable[[Conversation], Iterator[tuple]], fields: str) -> DataFrame:
    names = ["conversation", *(f.split()[0] for f in fields.split(", "))]

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for one in conversations(batches):
            for row in rows_of(one):
                rows.append((one.name, *row))
                size += 100 + sum(len(x) for x in row if isinstance(x, str))
                if size > IN_MEMORY:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
        yield pd.DataFrame(rows, columns=names)

    found = sorted_turns(turns).mapInPandas(work, f"conversation string, {fields}")
    name = F.when(F.col("conversation") != "-", F.substr("conversation", F.lit(2))).cast(turns.schema["conv_id"].dataType)
    return found.select(name.alias("conv_id"), *names[1:])


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, and may have
    ``lost``: true where a row only names a conversation whose turn is missing,
    so that one without any turns is reported as well. Turns are taken by
    ``turn`` (null first), those of equal ``turn`` by role, then text. Other columns are
    ignored, no rows give none.

    Returns, by ``conv_id``: ``gaps`` (turn numbers missing between the first
    and the last), ``blank``, ``duplicate`` (role and text seen before) and
    ``truncated`` (no ``.``, ``!`` or ``?`` at the end) turns, each counted by
    its first fault; ``illegal`` (neighbours whose roles can't follow each
    other), ``cost``, ``audit`` (the edits' initials: Keep, Rerole, Delete,
    Insert; of equally cheap ones the first in ASCII order) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines). A null role or
    text counts as one space. Turns without a ``conv_id`` are one conversation.
    """

    def report(one: Conversation) -> Iterator[tuple]:
        digest, between = sha256(), ""
        for _, role, text in one.repaired():
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        gaps = 0 if one.first is None else one.turn - one.first + 1 - one.turns
        yield gaps, *(one.faults[f] for f in FAULTS.values()), one.illegal, one.cost, one.audit, digest.hexdigest()

    counts = ", ".join(f"{c} long" for c in ("gaps", *FAULTS, "illegal", "cost"))
    return repair(turns, report, f"{counts}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of all repaired conversations: ``conv_id``, ``turn`` (from 0), ``edit``, ``role`` and ``text``.

    Input and edits are those of ``repair_report``.
    """
    return repair(turns, lambda one: ((i, *row) for i, row in enumerate(one.repaired())), "turn long, edit string, role string, text string")
