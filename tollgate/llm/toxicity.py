"""Toxicity scores from a lexicon that also finds misspelled terms.

The lexicon is learned from labelled documents: words, and beginnings of words, that toxic documents
hold far more often than others. It is kept as a trie, and a word is looked up by running a Levenshtein
automaton along the trie, which finds every term within the allowed number of edits at once. The steps
taken are remembered; most words leave the trie after two or three letters.

Found terms are judged by their windows, the words around them: those that stand close together count
as abuse, those between quotation marks as quotation. A logistic unit turns both into a probability."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.tables.locations import stored

# Labelled documents of each class that the lexicon and the weights are learned from.
SAMPLE_PER_CLASS = 3000
LEXICON_TERMS = 300
SHORTEST, LONGEST = 4, 24  # letters of a term; a longer word is known by its beginning
MAX_EDITS = 1
WINDOW = 12  # words on either side of a term
# Evidence (log-likelihood ratio) that chance gives to hardly one of a million pieces, and the fewest toxic documents.
LEAST_EVIDENCE, LEAST_DOCUMENTS = 25.0, 3
PIECES_AT_ONCE = 200_000  # counted pieces that a task holds before it passes them on

_WORD = re.compile(r"[^\W\d_]+")
_QUOTATION = re.compile(r"\"[^\"\n]{1,400}\"|“[^”\n]{1,400}”|„[^“”\n]{1,400}[“”]|«[^»\n]{1,400}»|‹[^›\n]{1,400}›")
_END = "$"  # marks terms that are whole words

Found = tuple[float, int, str]  # weight, minus the number of edits, term


def pieces(word: str) -> Iterable[str]:
    """What a word may be known by: its beginnings and, unless it is too long, the whole of it."""
    starts = (word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1))
    return chain(starts, [word + _END]) if SHORTEST <= len(word) <= LONGEST else starts


class Lexicon:
    """Terms in a trie, with the Levenshtein automaton that walks it.

    ``weights`` gives each term its weight for 0, 1, ... edits. A term that ends in ``$`` is a whole word,
    any other the beginning of a word."""

    def __init__(self, weights: dict[str, tuple[float, ...]]):
        self.weights = weights
        self.max_edits = max((len(w) for w in weights.values()), default=1) - 1
        self.children: list[dict[str, int]] = [{}]
        self.ends: tuple[dict[int, str], dict[int, str]] = ({}, {})  # node -> term, for beginnings and whole words
        for term in weights:
            node = 0
            for letter in term.removesuffix(_END):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.ends[term.endswith(_END)][node] = term
        # A state is the set of trie nodes reached so far, each with the fewest edits; state 0 has none.
        self.numbers: dict[tuple[tuple[int, int], ...], int] = {}
        self.states: list[tuple[tuple[int, int], ...]] = []
        self.steps: list[dict[str, int]] = []
        self.found: tuple[list[Found | None], list[Found | None]] = ([], [])
        self._number({})
        self.start = self._number({0: 0})

    def _number(self, nodes: dict[int, int]) -> int:
        waiting = list(nodes)
        while waiting:  # skip letters of the term that the word leaves out
            node = waiting.pop()
            for child in self.children[node].values():
                if nodes[node] + 1 <= min(self.max_edits, nodes.get(child, self.max_edits + 1) - 1):
                    nodes[child] = nodes[node] + 1
                    waiting.append(child)
        state = tuple(sorted(nodes.items()))
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            for found, ends in zip(self.found, self.ends):
                hits = [(self.weights[ends[node]][edits], -edits, ends[node]) for node, edits in state if node in ends]
                found.append(max((h for h in hits if h[0] > 0), default=None))
        return self.numbers[state]

    def _step(self, state: int, letter: str) -> int:
        nodes: dict[int, int] = {}
        for node, edits in self.states[state]:
            for key, child in chain(self.children[node].items(), [(None, node)]):  # None: a letter too many
                n = edits + (key != letter)
                if n <= self.max_edits and n < nodes.get(child, self.max_edits + 1):
                    nodes[child] = n
        following = self.steps[state][letter] = self._number(nodes)
        return following

    def look_up(self, word: str) -> Found | None:
        """The heaviest term in a lower-cased word, of equals the one with the fewest edits."""
        state, best, steps, (begun, whole) = self.start, None, self.steps, self.found
        for letter in word:
            following = steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not state:
                return best
            here = begun[state]
            if here and (best is None or here > best):
                best = here
        return max(filter(None, (best, whole[state])), default=None)

    def terms(self, text: str) -> tuple[list[tuple[int, int, Found]], int]:
        """All terms of a text as (number of the word, place in the text, term), and the number of words."""
        found, n, look_up = [], 0, self.look_up
        for n, word in enumerate(_WORD.finditer(text.lower()), 1):
            hit = look_up(word[0])
            if hit:
                found.append((n, word.start(), hit))
        return found, n


def context_scores(text: str, lexicon: Lexicon) -> tuple[float, float, float, float]:
    """What the terms of a text weigh: all that are not quoted, the heaviest window of these, their share
    of the text's words, and those in quotations."""
    found, words = lexicon.terms(text)
    if not found:
        return 0.0, 0.0, 0.0, 0.0
    spans = _QUOTATION.finditer(text.lower())
    span = next(spans, None)
    abuse = quoted = heaviest = window = 0.0
    near: deque[tuple[int, float]] = deque()
    for number, place, (weight, _, _) in found:
        while span and span.end() <= place:
            span = next(spans, None)
        if span and span.start() < place:
            quoted += weight
            continue
        abuse += weight
        window += weight
        near.append((number, weight))
        while near[0][0] < number - 2 * WINDOW:
            window -= near.popleft()[1]
        heaviest = max(heaviest, window)
    return abuse, heaviest, 100 * abuse / words, quoted


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    factors: np.ndarray  # of the scores' logarithms
    offset: float

    def probabilities(self, texts: Iterable[str]) -> np.ndarray:
        scores = np.array([context_scores(t, self.lexicon) for t in texts], float).reshape(-1, 4)
        return 1 / (1 + np.exp(-np.clip(np.log1p(scores) @ self.factors + self.offset, -50, 50)))


def fit_logistic(x: np.ndarray, y: np.ndarray, pull: float = 1.0, steps: int = 50) -> np.ndarray:
    """Factors and offset (last) of a logistic regression by Newton's method; ``pull`` draws factors to 0."""
    x = np.column_stack([x, np.ones(len(x))])
    w, ridge = np.zeros(x.shape[1]), np.diag([pull] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ (y - p) - ridge @ w)
        w += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-8:
            break
    return w


def choose_terms(candidates: Iterable[str], most: int = LEXICON_TERMS) -> list[str]:
    """The first ``most`` candidates, leaving out those that begin an earlier one or are begun by it."""
    chosen: list[str] = []
    for term in candidates:
        if len(chosen) == most:
            break
        if not any(term.startswith(c) or c.startswith(term) for c in chosen):
            chosen.append(term)
    return chosen


def _counted(sample: DataFrame, found_in) -> DataFrame:
    """Documents per class, ``toxic`` and ``clean``, that hold each of what ``found_in(text)`` yields."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (Counter(), Counter())
        for batch in chain(batches, [None]):
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns)) if batch else ():
                held[toxic].update(set(found_in(text)))
                if len(held[0]) + len(held[1]) > PIECES_AT_ONCE or batch is None:
                    yield from passed_on(held)
            if batch is None:
                yield from passed_on(held)

    def passed_on(held: tuple[Counter, Counter]) -> Iterator[pa.RecordBatch]:
        for toxic, some in enumerate(held):
            none = np.zeros(len(some), np.int64)
            n = np.fromiter(some.values(), np.int64, len(some))
            yield pa.RecordBatch.from_pydict({"piece": pa.array(list(some), pa.string()), "toxic": n if toxic else none,
                                              "clean": none if toxic else n})
            some.clear()

    return (sample.select("toxic", "text").mapInArrow(count, "piece string, toxic long, clean long")
            .groupBy("piece").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _evidence(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """Log-likelihood ratio between a piece that depends on toxicity and one that doesn't."""
    share = (toxic + clean) / float(n_toxic + n_clean)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    return (part(toxic, share * n_toxic) + part(n_toxic - toxic, (1 - share) * n_toxic)
            + part(clean, share * n_clean) + part(n_clean - clean, (1 - share) * n_clean))


def learn_lexicon(sample: DataFrame, n_toxic: int, n_clean: int) -> Lexicon:
    """Choose the terms by the evidence for them and weigh each by how much more often toxic documents
    hold it. A misspelled term weighs the same, or less if clean documents are seen to hold it as well."""
    counted = _counted(sample, lambda text: (p for w in set(_WORD.findall(text.lower())) for p in pieces(w)))
    toxic, clean = F.col("toxic"), F.col("clean")
    best = (counted.where((toxic >= LEAST_DOCUMENTS) & (toxic * float(n_clean) > clean * float(n_toxic)))
            .withColumn("evidence", _evidence(toxic, clean, n_toxic, n_clean)).where(F.col("evidence") >= LEAST_EVIDENCE)
            .orderBy(F.round("evidence", 6).desc(), F.length("piece").desc(), "piece").limit(20 * LEXICON_TERMS).collect())
    seen = {r["piece"]: (r["toxic"], r["clean"]) for r in best}

    def weight(in_toxic: float, in_clean: float) -> float:
        return float(np.log((in_toxic + 0.5) / (n_toxic + 1)) - np.log((in_clean + 0.5) / (n_clean + 1)))

    exact = {t: weight(*seen[t]) for t in choose_terms(seen)}
    plain = Lexicon({t: (w,) * (MAX_EDITS + 1) for t, w in exact.items()})
    misspelled = {r["piece"]: (r["toxic"], r["clean"]) for r in _counted(
        sample, lambda text: (f"{-edits} {term}" for _, _, (_, edits, term) in plain.terms(text)[0] if edits)).collect()}

    def with_edits(term: str, edits: int) -> float:
        in_toxic, in_clean = misspelled.get(f"{edits} {term}", (0, 0))
        return min(exact[term], weight(in_toxic + seen[term][0] / 10, in_clean + seen[term][1] / 10))

    return Lexicon({t: (w, *(with_edits(t, e) for e in range(1, MAX_EDITS + 1))) for t, w in exact.items()})


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel | None:
    """Learn from at most ``per_class`` whole documents of either class, drawn by a hash of the identifier.

    Texts stay with the tasks: term counts and four numbers per drawn document come back. Documents
    without a label are ignored, a NULL text counts as empty, and of rows that repeat an identifier one
    is used. ``None`` when one of the two classes has no documents."""
    marked = (docs.select(F.col(id_column).alias("id")).join(
        labels.select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("toxic")), "id")
        .where("toxic IS NOT NULL").groupBy("id").agg(F.max("toxic").alias("toxic")))
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    drawn = [marked.where(F.col("toxic") == toxic).orderBy(F.xxhash64("id"), "id").limit(per_class) for toxic in (False, True)]
    chosen = docs.sparkSession.createDataFrame([tuple(r) for some in drawn for r in some.collect()], marked.schema)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").dropDuplicates(["id"]), "toxicity-sample")
    n_clean, n_toxic = (min(counts[c], per_class) for c in (False, True))
    lexicon = learn_lexicon(sample, n_toxic, n_clean)

    @F.arrow_udf("array<double>")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([context_scores(t, lexicon) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = sample.select("id", scores("text").alias("scores"), F.col("toxic").cast("double").alias("toxic")).orderBy("id").toPandas()
    *factors, offset = fit_logistic(np.log1p(np.stack(rows["scores"])), rows["toxic"].to_numpy())
    drawn_odds, all_odds = np.log(n_toxic / n_clean), np.log(counts[True] / counts[False])
    return ToxicityModel(lexicon, np.array(factors), float(offset - drawn_odds + all_odds))


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """Probability (0 to 1) that a text is toxic. NULL counts as empty; without a model every text scores 0."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts.to_pylist()), pa.float64())

    return score(F.coalesce(text, F.lit("")))
