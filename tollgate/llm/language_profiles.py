"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order. A text's own list is compared
with every profile: each n-gram counts by how far out of place it is, or by the length of the
profile when it is missing there, and the language with the smallest sum wins."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE_LENGTH = 400
UNKNOWN = "und"
# N-grams are numbered by a hash of their letters.
GRAMS = 1 << 16


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point: itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint32, 0x110000)


def grams(text: str) -> np.ndarray:
    """Numbers of all n-grams of one to three letters of a lower-cased text. The start and end of a
    word count as a letter; nothing spans two words."""
    found = letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    found = np.concatenate([[0], found, [0]]).astype(np.uint32)
    found = found[(found > 0) | np.concatenate([[True], found[:-1] > 0])]
    if len(found) < 3:
        return np.zeros(0, np.uint16)
    a, b, c = found[:-2], found[1:-1], found[2:]
    one = b * np.uint32(0x9E3779B1)
    two = (found[:-1] * np.uint32(0x85EBCA77) + np.uint32(1)) ^ (found[1:] * np.uint32(0x9E3779B1))
    three = (a * np.uint32(0xC2B2AE3D) + np.uint32(2)) ^ (b * np.uint32(0x27D4EB2F)) ^ (c * np.uint32(0x165667B1))
    mixed = np.concatenate([one[b > 0], two, three[b > 0]])
    return ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.uint16)


def learn_profiles(docs: DataFrame, text_column: str, language_column: str, length: int = PROFILE_LENGTH) -> dict[str, np.ndarray]:
    """Each language's rank table: for every n-gram its place in the profile, or ``length``.

    Counts cover all rows with a language and a text. Each task counts what it reads and Spark adds
    the counts up; ``length`` rows per language come back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(GRAMS, np.int64))
        for batch in batches:
            texts: dict[str, list[str]] = defaultdict(list)
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts[language].append(text)
            for language, some in texts.items():
                totals[language] += np.bincount(grams(" ".join(some)), minlength=GRAMS)
        for language, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(seen), pa.string()),
                                              "gram": seen.astype(np.int32), "n": total[seen]})

    counted = (docs.select(F.col(language_column).cast("string").alias("lang"), F.col(text_column).alias("text")).dropna()
               .mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, np.ndarray] = {}
    for row in counted.withColumn("place", place).where(F.col("place") <= length).select("lang", "gram", "place").collect():
        profiles.setdefault(row["lang"], np.full(GRAMS, length, np.int32))[row["gram"]] = row["place"] - 1
    return dict(sorted(profiles.items()))


def nearest(text: str, tables: np.ndarray, length: int) -> tuple[int, float]:
    """The row of ``tables`` (one rank table each) with the smallest out-of-place distance, the first
    of equals, and the likeness (1: the same order, 0: nothing in common); -1 without letters."""
    found = np.sort(grams(text), kind="stable")
    if not len(found):
        return -1, 0.0
    starts = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
    counts = np.diff(np.append(starts, len(found)))
    # Most frequent first; equal counts in the order of the n-gram numbers.
    key = np.sort((counts.astype(np.int64) << 16) + (GRAMS - 1 - found[starts].astype(np.int64)))[::-1][:length]
    own = GRAMS - 1 - (key & (GRAMS - 1))
    ranks = tables[:, own]
    distance = np.where(ranks == length, length, np.abs(ranks - np.arange(len(own)))).sum(1)
    best = int(np.argmin(distance))
    return best, 1 - float(distance[best]) / (length * len(own))


def identify(text: Column, profiles: dict[str, np.ndarray], length: int = PROFILE_LENGTH) -> Column:
    """``struct<lang_pred string, score double>`` for a text column. A text that is NULL or has no
    letters is ``und`` with score 0, and so is every text when there are no profiles."""
    names = list(profiles)
    tables = np.array([profiles[n] for n in names], np.int32).reshape(len(names), GRAMS)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def identified(texts: pa.Array) -> pa.Array:
        found = [nearest(t, tables, length) if names else (-1, 0.0) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([names[k] if k >= 0 else UNKNOWN for k, _ in found], pa.string()),
             pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"])

    return identified(F.coalesce(text, F.lit("")))
