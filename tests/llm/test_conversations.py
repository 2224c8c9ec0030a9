"""All chat turns here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from trailsync.llm import conversations as chats

SCHEMA = "conv_id long, turn long, role string, text string, lost boolean, note string"
WHITE = " \t\n\v\f\r"


def faults(rows):
    seen, found = set(), []
    for role, text in rows:
        bare = text.strip(WHITE)
        found.append("b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def brute_repair(rows):
    """The cheapest edits, found by trying all: up to two inserts around every turn."""
    best, found = None, faults(rows)
    ways = [[("K", 0), ("R", 3), ("D", 4)] if f in ("", "t") else [("D", 4)] for f in found]
    for inserts in product(range(3), repeat=len(rows) + 1):
        if best and 3 * sum(inserts) > best[0]:
            continue
        for chosen in product(*ways):
            cost = 3 * sum(inserts) + sum(c + 3 * (f == "t" and e != "D") for (e, c), f in zip(chosen, found))
            if best and cost > best[0]:
                continue
            made, audit = [], ""
            for i in range(len(rows) + 1):
                for _ in range(inserts[i]):
                    made.append(("assistant" if made and made[-1][0][0] == "u" else "user", ""))
                    audit += "I"
                if i < len(rows):
                    edit, (role, text) = chosen[i][0], rows[i]
                    audit += edit
                    if edit == "R":
                        role = "assistant" if made and made[-1][0][:1] == "u" else "user"
                    if edit != "D":
                        made.append((role or " ", text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in made)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, made
    return best


def brute_report(name, turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    rows = [(role, text) for _, role, text in turns]
    numbers = {t for t, *_ in turns if t is not None}
    kinds = faults(rows)
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(rows, rows[1:]))
    cost, audit, made = brute_repair(rows)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    lines = "\n".join(f"{r}:{t}" for r, t in made)
    return name, gaps, *(kinds.count(k) for k in "bdt"), illegal, cost, audit, sha256(lines.encode()).hexdigest()


def random_chats(n, seed):
    rng = random.Random(seed)
    for name in range(n):
        turns = []
        for turn in range(rng.randint(1, 5)):
            role = rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""])
            text = rng.choice(["", " \n", "Yes.", "No!", "Why?\n", "cut off", "two.\nlines", "\xa0", f"turn {turn}.", f"{turn} so"])
            turns.append((rng.choice([turn, turn, turn * 2, None]), role, text))
        yield name, turns


def test_repairs_equal_the_best_of_all_edits(spark):
    made = dict(random_chats(150, 5))
    rows = [(name, *turn, None, "") for name, turns in made.items() for turn in turns]
    random.Random(6).shuffle(rows)
    found = sorted(tuple(r) for r in chats.repair_report(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == [brute_report(name, turns) for name, turns in sorted(made.items())]


def test_lost_null_and_missing_turns(spark):
    rows = [(1, 0, "user", "Hi.", True, ""), (None, None, None, None, False, ""), (None, 2, "user", "Hi.", None, ""), (None, 5, "assistant", "Yes.", None, "")]
    found = {r.conv_id: tuple(r)[1:] for r in chats.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert found[None] == (2, 1, 0, 0, 1, 4, "DKK", sha256(b"user:Hi.\nassistant:Yes.").hexdigest())
    assert not chats.repair_report(spark.createDataFrame([], SCHEMA)).collect()


def test_long_conversations_go_through_many_batches_and_files(spark):
    rows = [(0, i, "user" if i % 2 == 0 else "assistant", f"{i}." * 500, None, "") for i in range(24_000)]
    rows[7001] = (0, 7001, "user", "Wrong role.", None, "")
    (found,) = chats.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert (found.cost, found.illegal, found.audit) == (3, 2, "K" * 7001 + "R" + "K" * 16_998)
    turns = chats.repaired_turns(spark.createDataFrame(rows, SCHEMA)).where("edit = 'R'").collect()
    assert [tuple(t) for t in turns] == [(0, 7001, "R", "assistant", "Wrong role.")]


@pytest.mark.parametrize("roles, audit", [("", ""), ("s", "D"), ("u", "KI"), ("sua", "KKK"), ("uua", "KIKK"), ("uau", "KKKI"), ("asua", "DKKK")])
def test_known_repairs(roles, audit):
    import pandas as pd

    names = {"s": "system", "u": "user", "a": "assistant"}
    one = chats.Conversation("x")
    one.add(pd.DataFrame([(i, True, names[r], f"{i}.", False, 0) for i, r in enumerate(roles)], columns=["turn", "has_turn", "role", "text", "lost", "fault"]).astype({"lost": bool}))
    one.end()
    assert one.audit == audit
