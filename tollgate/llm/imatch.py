"""Document fingerprints by I-Match with randomised lexicons.

A lexicon holds the terms that are neither common nor rare: their inverse document frequency lies in
a chosen band. A document is reduced to its sorted distinct terms in the lexicon, and one hash is
taken for each of several random subsets of the lexicon. Small subsets still agree when part of a
document was changed, so the share of equal hashes tells how alike two documents are."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Shares of documents that hold a term, as bounds of the band.
RAREST, MOST_COMMON = 0.0005, 0.2
# Each subset keeps one in so many terms (powers of 2); every rate is drawn SUBSETS times.
RATES = [4, 16, 64, 256, 1024]
SUBSETS = 24
# Documents whose texts are laid side by side in one task, and the most such ranges.
NEIGHBOURS, MOST_RANGES = 2000, 10_000
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SEEDS = np.arange(1, SUBSETS + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
_TERM = re.compile(r"\w+")


def term_hashes(text: str) -> np.ndarray:
    """Hashes of the distinct terms of a lower-cased text, sorted. A text without terms is one term."""
    terms = set(_TERM.findall(text.lower())) or {text}
    found = np.fromiter((xxhash.xxh64_intdigest(t) for t in terms), np.uint64, len(terms))
    return np.sort(found)


def learn_lexicon(docs: DataFrame, text_column: str, rarest: float = RAREST, most_common: float = MOST_COMMON) -> np.ndarray:
    """Sorted hashes of the terms that at least a share ``rarest`` and at most a share ``most_common``
    of all documents hold, and more than one.

    All documents count. The lexicon has at most (mean distinct terms of a document) / ``rarest``
    terms, whatever the size of the corpus, so it can be sent to every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(set(_TERM.findall(text.lower())))
        terms = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
        yield pa.RecordBatch.from_pydict({"term": terms.view(np.int64), "n": np.fromiter(found.values(), np.int64, len(found))})

    texts = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    n_documents = texts.count()
    counted = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    band = counted.where((F.col("n") > 1) & F.col("n").between(rarest * n_documents, most_common * n_documents))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def fingerprint(text: str, lexicon: np.ndarray) -> str:
    """One hash of eight hex digits per subset, zero where a subset holds none of the terms.
    A text with no term in the lexicon is judged by all its terms."""
    terms = term_hashes(text)
    if len(lexicon):
        known = terms[lexicon[np.minimum(np.searchsorted(lexicon, terms), len(lexicon) - 1)] == terms]
        terms = known if len(known) else terms
    mixed = (terms ^ _SEEDS) * _MIX
    mixed = (mixed ^ mixed >> np.uint64(32)) * _MIX
    draws = mixed >> np.uint64(40)
    # The hash of a set of terms is the sum of theirs, so all subsets of one rate take a single step.
    sums = [np.where(draws & np.uint64(rate - 1), np.uint64(0), mixed | np.uint64(1)).sum(1) for rate in RATES]
    return np.stack(sums, 1).astype(">u4").tobytes().hex()


def alike(a: str, b: str) -> float:
    """How alike two fingerprints are (0 to 1): the largest share of equal hashes at one rate, among
    the rates at which a third of the subsets or more hold terms of either document."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f), ">u4").reshape(SUBSETS, len(RATES)) for f in (a, b))
    used = ((x != 0) | (y != 0)).sum(0)
    same = ((x == y) & (x != 0)).sum(0)
    enough = used >= SUBSETS / 3
    return float((same[enough] / used[enough]).max()) if enough.any() else 0.0


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([alike(x, y) for x, y in zip(a, b)], dtype="float64")


def _in_ranges(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text`` and ``guest``, from the highest identifier to the lowest within a range of them. The highest of a
    range is also a guest in the range above it (the highest of all: in the lowest), so that every text meets
    the next lower one in its own range and moves once."""
    ids = docs.select(F.col(id_column).alias("id"))
    n_ranges = min(MOST_RANGES, max(1, ids.count() // NEIGHBOURS))
    found = ids.approxQuantile("id", [i / n_ranges for i in range(1, n_ranges)], 0.1 / n_ranges) if n_ranges > 1 else []
    bounds = np.unique(np.array(found, np.int64))

    @F.arrow_udf("int")
    def range_of(some: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, some.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)), pa.int32())

    tops = sorted(tuple(r) for r in ids.where("id IS NOT NULL").groupBy(range_of("id").alias("part")).agg(F.max("id").alias("top")).collect())
    above = [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)]
    guests = F.broadcast(docs.sparkSession.createDataFrame(above, "top long, above int"))  # one row per range
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    own = F.struct(range_of("id").alias("part"), F.lit(False).alias("guest"))
    places = F.array_compact(F.array(own, F.when(F.col("above").isNotNull(), F.struct(F.col("above").alias("part"), F.lit(True).alias("guest")))))
    return (texts.join(guests, F.col("id") == F.col("top"), "left").select("id", "text", F.explode(places).alias("at")).select("id", "text", "at.*")
            .repartition("part").sortWithinPartitions("part", "guest", F.desc("id"), "text").select("id", "text", "guest"))


def compare_with_next(docs: DataFrame, lexicon: np.ndarray, change: Callable[[str, str], str], id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Fingerprint every text, a changed version of it and the next text, in descending order of the identifier (after
    the lowest comes the highest). ``change`` makes the changed version from a text and the next one.

    Returns one row per input row: the identifier, ``n_chars``, ``changed_sha256``, ``fingerprint``, ``changed_fingerprint`` and
    ``next_fingerprint``. NULL texts are empty. Rows that repeat an identifier follow each other in the order of
    their texts; rows without one come last. Identifiers are whole numbers. Other columns are ignored."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            rows = []
            for identifier, text, guest in zip(batch["id"].astype(object), batch["text"], batch["guest"]):
                if guest and before is None:
                    continue
                own = fingerprint(text, lexicon)
                if before:
                    changed = change(before[1], text)
                    rows.append((before[0], len(before[1]), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), before[2],
                                 fingerprint(changed, lexicon), own))
                before = None if guest else (None if pd.isna(identifier) else int(identifier), text, own)
            yield pd.DataFrame(rows, columns=["id", "n_chars", "changed_sha256", "fingerprint", "changed_fingerprint", "next_fingerprint"]).astype({"id": "Int64"})

    found = _in_ranges(docs, id_column, text_column).mapInPandas(
        prints, "id long, n_chars long, changed_sha256 string, fingerprint string, changed_fingerprint string, next_fingerprint string")
    return found.withColumnRenamed("id", id_column)
