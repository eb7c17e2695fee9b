"""Repairs against a search through all edits, on conversations made up here."""

import random
from itertools import product

from tollgate.llm.conversation_repair import repair, repair_conversations, turn_edits

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def cheapest_by_trial(turns):
    """Cost and initials of the best of all edits with up to two insertions in each place."""
    found = []
    inserted = ["", "u", "a", "ua", "au"]
    for edits in product("KRD", repeat=len(turns)):
        for extra in product(inserted, repeat=len(turns) + 1):
            cost, audit, said = 5 * len(extra[0]), "I" * len(extra[0]), [extra[0]]
            for edit, more, (initial, must_go, broken) in zip(edits, extra[1:], turns):
                if edit != "D" and must_go:
                    break
                # Another role: whichever fits, marked by a question mark.
                said += [{"K": initial, "R": "?", "D": ""}[edit], more]
                cost += {"K": 0, "R": 1, "D": 2}[edit] + 5 * (edit != "D" and broken) + 5 * len(more)
                audit += edit + "I" * len(more)
            else:
                roles = "".join(said)
                pairs = roles.removeprefix("s") or ("" if not roles else "x")
                if len(pairs) % 2 == 0 and all(r in ("ua"[i % 2], "?") for i, r in enumerate(pairs)):
                    found.append((cost, audit))
    return min(found)


def test_lightest_repair_equals_the_best_of_all_edits():
    rng = random.Random(4)
    for n in [0, 1, 2, 3, 3, 3, 4, 4]:
        turns = [(rng.choice("suuaaax"), rng.random() < 0.2, rng.random() < 0.3) for _ in range(n)]
        assert repair([turn_edits(*t) for t in turns]) == cheapest_by_trial(turns), turns


def test_blocks_change_nothing(monkeypatch):
    rng = random.Random(5)
    turns = [turn_edits(rng.choice("uuaas"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(300)]
    in_blocks = repair(turns)
    monkeypatch.setattr("tollgate.llm.conversation_repair.BLOCK", 1000)
    assert repair(turns) == in_blocks


def test_repaired_conversations(spark):
    # Made-up chats: a lost answer, a repeated and a blank turn, NULLs, and one of many turns.
    rows = [(1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi!", "x"), (1, 2, "assistant", "Hello.", "x"), (1, 4, "user", "And now?", "x"),
            (2, 0, "user", "One.", "x"), (2, 1, "assistant", "Two.", "x"), (2, 1, "assistant", "Two.", "x"), (2, 3, "user", " \t", "x"),
            (3, None, None, None, None), (4, None, "user", "A.", "x"), (4, 0, "user", "B.", "x"), (None, 7, "user", "C", "x")]
    rows += [(5, i, "user" if i % 2 == 0 else "assistant", f"{i}.", "x") for i in range(1000)]
    found = {r["conv_id"]: r.asDict(recursive=True) for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert [found[1][c] for c in columns] == [1, 0, 0, 0, 0, 2, "KKKD"]
    assert [found[2][c] for c in columns] == [1, 1, 1, 0, 1, 4, "KKDD"]
    assert [t["text"] for t in found[2]["repaired"]] == ["One.", "Two."]
    assert [found[3][c] for c in columns] == [0, 1, 0, 0, 0, 2, "D"] and found[3]["repaired"] == []
    assert found[4]["audit"] == "KR" and found[4]["repaired"] == [{"role": "user", "text": "A."}, {"role": "assistant", "text": "B."}]
    assert found[None]["audit"] == "D" and found[None]["truncated"] == 1
    assert found[5]["cost"] == 0 and len(found[5]["repaired"]) == 1000
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
