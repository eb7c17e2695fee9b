"""The burst trie against a plain dictionary of beginnings, on conversations made up here."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tollgate.llm.conversation_trie import NODE, conversation_trie, turn_key


def plain_trie(conversations):
    members = {}
    for number, turns in conversations:
        for depth in range(len(turns or []) + 1):
            members.setdefault(tuple((turns or [])[:depth]), []).append((number, depth == len(turns or [])))
    children = {p: [c for c in members if len(c) == len(p) + 1 and c[:-1] == p] for p in members}

    def leaves(p):
        return sum(map(leaves, children[p])) or 1

    def saved(p):
        return (len(members[p]) - 1) * (len(p[-1]) if p else 0) + sum(map(saved, children[p]))

    for p, held in members.items():
        ends = ",".join(map(str, sorted(n for n, last in held if last)))
        parent = min(n for n, _ in members[p[:-1]]) if p else None
        yield min(n for n, _ in held), len(p), parent, len(held), len(children[p]), leaves(p), saved(p), hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("container_size", [1, 4, 1000])
def test_nodes_equal_those_of_a_plain_trie(spark, container_size):
    rng = random.Random(8)
    made_up = [(i, [rng.choice(["hé", "ok", ""]) for _ in range(rng.randrange(5))]) for i in range(60)]
    made_up += [(100 + i, ["the same"] * 12) for i in range(30)] + [(200, None), (7, ["ok"]), (7, ["ok"]), (201, [str(i) for i in range(150)])]
    rows = spark.createDataFrame([(i, t, 0) for i, t in made_up], "conv_id long, turns array<string>, depth int").repartition(5)
    keyed = rows.withColumn("turns", F.transform("turns", lambda t: turn_key(F.lit("user"), t)))
    found = conversation_trie(keyed, container_size)
    assert found.columns == NODE
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain_trie(made_up)))
    assert conversation_trie(keyed.limit(0), container_size).count() == 0


def test_turns_differ_in_role_or_text(spark):
    rows = spark.createDataFrame([("user", "a"), ("use", "ra"), ("user", None), (None, "user"), (None, None)], "role string, text string")
    assert rows.select(turn_key(F.col("role"), F.col("text"))["key"]).distinct().count() == 5
