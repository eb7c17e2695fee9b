"""The lexicon's automaton against plain edit distances, and scores on held-out texts. All words and texts
are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tollgate.llm.toxicity import Lexicon, context_scores, learn_toxicity, toxicity_score

WORDS = "river stone letter garden window market summer paper silver bridge".split()
INSULTS = ["blockhead", "nitwit", "dunderhead"]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2])
def test_automaton_finds_every_term_within_the_edits(most):
    rng = random.Random(most)
    terms = {"".join(rng.choices("abc", k=rng.randrange(3, 7))) for _ in range(12)}
    whole, begun = (sorted(t + mark for t in terms) for mark in ("$", ""))
    for lexicon, starts in ((Lexicon({t: (3.0, 2.0, 1.0)[:most + 1] for t in whole}), False), (Lexicon({t: (3.0, 2.0, 1.0)[:most + 1] for t in begun}), True)):
        for _ in range(400):
            word = "".join(rng.choices("abcd", k=rng.randrange(0, 9)))
            texts = [word[:n] for n in range(len(word) + 1)] if starts else [word]
            nearest = min(edits(t, part) for t in terms for part in texts)
            found = lexicon.look_up(word)
            assert (found[0] if found else None) == (3.0 - nearest if nearest <= most else None), word


def test_quotation_is_told_from_abuse():
    lexicon = Lexicon({f"{t}$": (4.0, 2.0) for t in INSULTS})
    assert context_scores("You nitwit, you blockhed!", lexicon) == (6.0, 6.0, 150.0, 0.0)
    assert context_scores("They wrote “you nitwit” and \"blockhead\" on it.", lexicon) == (0.0, 0.0, 0.0, 8.0)
    apart = context_scores(f"nitwit {'stone ' * 40} nitwit", lexicon)
    assert apart[:2] == (8.0, 4.0)
    assert context_scores("", lexicon) == context_scores("stone", lexicon) == (0.0,) * 4


def test_scores_on_held_out_texts(spark):
    rng = random.Random(9)

    def text(toxic):
        words = rng.choices(WORDS, k=40)
        for _ in range(4 * toxic):
            words[rng.randrange(40)] = rng.choice(INSULTS)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), "x") for i in range(400)]
    odd = [(900, None, "x"), (901, "", "x"), (902, "word " * 30_000, "x"), (903, "é" * 50_000, "x"), (904, "you dunderhaed nitwitt blockhaed nitwi", "x"),
           (905, "stone", "x"), (905, "stone", "x"), (906, "the word „nitwit“ is old", "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(900, None), (905, 0)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert {t.removesuffix("$") for t in model.lexicon.weights} == set(INSULTS)
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("p")).collect()
    scores = {r["doc_id"]: r["p"] for r in scored}
    assert len(scored) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)]) == 1
    assert scores[904] >= 0.5 and max(scores[i] for i in (900, 901, 902, 903, 905, 906)) < 0.5
    assert learn_toxicity(docs, labels.where("toxic = 0")) is None and learn_toxicity(docs.limit(0), labels) is None
    assert docs.limit(0).select(toxicity_score(F.col("text"), None)).count() == 0
