"""Document quality from a small byte-level convolutional network, in numpy.

Every byte becomes a few fixed features. Learned filters slide over the whole document, eight
bytes wide in steps of four. Their responses are max-pooled in chunks that overlap by half, the
chunks are averaged, and a logistic unit combines them into the probability of good quality."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.tables.locations import stored

STEP = 4  # bytes between two positions of a filter
HALF_CHUNK = 256  # bytes; a chunk is two of these
FILTERS = 64
# Labelled documents of each class that the network learns from, and the bytes that they may have together.
SAMPLE_PER_CLASS, SAMPLE_BYTES = 1200, 32 << 20
PIECE = 1 << 18  # bytes whose filter responses are held at once, a whole number of half-chunks


def _byte_features() -> np.ndarray:
    """What kind of character a byte belongs to, and its place on a circle, which tells letters apart."""
    byte = np.arange(256)
    lower, upper = (byte >= 97) & (byte <= 122), (byte >= 65) & (byte <= 90)
    digit, space = (byte >= 48) & (byte <= 57), np.isin(byte, [9, 10, 13, 32])
    punctuation = (byte > 32) & (byte < 127) & ~lower & ~upper & ~digit
    angle = 2 * np.pi * ((byte * 7) % 26) / 26
    letter = lower | upper
    kinds = [lower, upper, digit | (byte >= 128), space, punctuation, byte == 10]
    return np.stack([*kinds, letter * np.sin(angle), letter * np.cos(angle)], 1).astype(np.float32)


FEATURES = _byte_features()
WIDTH = STEP * FEATURES.shape[1]


def lay_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts one after another, each filled up with zero bytes to whole half-chunks, and the
    number of half-chunks of each."""
    halves = np.array([(len(t) + STEP) // HALF_CHUNK + 1 for t in texts], np.int64)
    flat = b"".join(t.ljust(n * HALF_CHUNK, b"\0") for t, n in zip(texts, halves.tolist()))
    return np.frombuffer(flat, np.uint8), halves


@dataclass
class QualityNet:
    filters: np.ndarray  # (two steps x WIDTH, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def _strongest(self, data: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of every filter in every half-chunk, and the position it comes from. The last
        position of a text has nothing after it: the next text doesn't count."""
        per_half = HALF_CHUNK // STEP
        starts = (np.cumsum(halves) - halves) * per_half
        pooled, places = [np.zeros((0, FILTERS), np.float32)], [np.zeros((0, FILTERS), np.int64)]
        for at in range(0, len(data), PIECE):
            steps = FEATURES.take(data[at:at + PIECE + HALF_CHUNK], 0, mode="clip").reshape(-1, WIDTH).T
            first, n = at // STEP, steps.shape[1]
            after = self.filters[WIDTH:].T @ steps
            after[:, starts[np.searchsorted(starts, first):np.searchsorted(starts, first + n)] - first] = 0
            responses = self.filters[:WIDTH].T @ steps
            responses[:, :-1] += after[:, 1:]
            responses = responses.reshape(FILTERS, -1, per_half)[:, : PIECE // HALF_CHUNK]
            best = responses.argmax(2)
            pooled.append(np.take_along_axis(responses, best[..., None], 2)[..., 0].T)
            places.append(best.T + first + np.arange(best.shape[1])[:, None] * per_half)
        return np.concatenate(pooled), np.concatenate(places)

    @staticmethod
    def _chunks(halves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last half-chunk of every chunk, and the number of chunks per document."""
        per_doc = np.maximum(halves - 1, 1)
        first = np.arange(per_doc.sum()) + np.repeat(np.cumsum(halves) - halves - np.cumsum(per_doc) + per_doc, per_doc)
        return first, first + np.repeat(halves > 1, per_doc), per_doc

    def probabilities(self, texts: list[bytes], at_once: int = 1 << 20) -> np.ndarray:
        """One probability per text; texts are taken in groups of about ``at_once`` bytes."""
        out, group, size = [], [], 0
        for text in [*texts, None]:
            if group and (text is None or size + len(text) > at_once):
                out.append(self._group(group))
                group, size = [], 0
            if text is not None:
                group.append(text)
                size += len(text)
        return np.concatenate([np.zeros(0), *out])

    def _group(self, texts: list[bytes]) -> np.ndarray:
        data, halves = lay_out(texts)
        pooled, _ = self._strongest(data, halves)
        first, last, per_doc = self._chunks(halves)
        chunk = np.maximum(np.maximum(pooled[first], pooled[last]) + self.bias, 0)
        mean = np.add.reduceat(chunk, np.cumsum(per_doc) - per_doc, axis=0) / per_doc[:, None]
        # Rounded, so that sums taken in another order give the same score.
        return np.round(1 / (1 + np.exp(-np.clip((mean * self.weights).sum(1, np.float64) + self.offset, -50, 50))), 6)


def slopes(data: np.ndarray, halves: np.ndarray, places: np.ndarray, down: np.ndarray) -> np.ndarray:
    """How the filters should change, from the positions that their responses came from: for each of the bytes that
    a filter covers, the changes are added up per value of the byte."""
    chunk, number = np.nonzero(down)
    change, at = down[chunk, number], places[chunk, number]
    last = np.zeros(len(data) // STEP, bool)
    last[np.cumsum(halves) * (HALF_CHUNK // STEP) - 1] = True
    before_end = change * ~last[at]
    padded = np.concatenate([data, np.zeros(STEP, np.uint8)])
    slope = [FEATURES.T @ np.bincount(padded[at * STEP + k].astype(np.int64) * FILTERS + number, change if k < STEP else before_end,
                                      256 * FILTERS).reshape(256, FILTERS) for k in range(2 * STEP)]
    return np.concatenate(slope).astype(np.float32)


def train(texts: list[bytes], good: np.ndarray, share_good: float, epochs: int = 20, seed: int = 1) -> QualityNet:
    """Fit the network with Adam on a sample that has both classes; ``share_good`` is the share of
    good documents among all labelled ones, to which the probabilities are set at the end, from the
    share that the sample has."""
    rng = np.random.default_rng(seed)
    net = QualityNet(rng.normal(0, 0.3, (2 * WIDTH, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                     rng.normal(0, 0.1, FILTERS).astype(np.float32), 0.0)
    offset = np.zeros(1, np.float32)
    values = [net.filters, net.bias, net.weights, offset]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    # Batches of documents of similar length, so that one very long text does not drown the others.
    order = np.argsort([len(t) for t in texts], kind="stable")
    batches = [order[i:i + 32] for i in range(0, len(order), 32)]
    step = 0
    for epoch in range(epochs):
        for k in rng.permutation(len(batches)):
            rows = batches[k]
            data, halves = lay_out([texts[i] for i in rows])
            pooled, places = net._strongest(data, halves)
            first, last, per_doc = net._chunks(halves)
            from_half = np.where(pooled[first] >= pooled[last], first[:, None], last[:, None])
            chunk = np.maximum(np.take_along_axis(pooled, from_half, 0) + net.bias, 0)
            mean = np.add.reduceat(chunk, np.cumsum(per_doc) - per_doc, axis=0) / per_doc[:, None]
            p = 1 / (1 + np.exp(-np.clip(mean @ net.weights + offset[0], -50, 50)))
            error = ((p - good[rows]) / len(rows)).astype(np.float32)
            down = np.repeat(error / per_doc, per_doc)[:, None] * net.weights * (chunk > 0)
            slope = slopes(data, halves, np.take_along_axis(places, from_half, 0), down)
            step += 1
            for value, (m, v), g in zip(values, moments, (slope, down.sum(0), mean.T @ error, error.sum(keepdims=True))):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                rate = 0.01 * (1 - epoch / epochs) + 0.0005
                value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    sampled = good.mean()
    net.offset = float(offset[0] + np.log(share_good / (1 - share_good)) - np.log(sampled / (1 - sampled)))
    return net


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> QualityNet | None:
    """Train on at most ``per_class`` whole documents of either class, drawn by a hash of the identifier, and
    fewer if their texts have more than ``SAMPLE_BYTES`` together: a text that no longer fits is passed over.
    Only the drawn texts are fetched.

    Documents without a label are ignored, a NULL text counts as empty, and of rows that repeat an
    identifier one is used. ``None`` when one of the two classes has no documents to learn from."""
    marked = (docs.select(F.col(id_column).alias("id")).join(
        labels.select(F.col(id_column).alias("id"), (F.col(label_column) > 0).alias("good")), "id")
        .where("good IS NOT NULL").groupBy("id").agg(F.max("good").alias("good")))
    counts = {r["good"]: r["count"] for r in marked.groupBy("good").count().collect()}
    if len(counts) < 2:
        return None
    drawn = [marked.where(F.col("good") == good).orderBy(F.xxhash64("id"), "id").limit(per_class) for good in (False, True)]
    chosen = docs.sparkSession.createDataFrame([tuple(r) for some in drawn for r in some.collect()], marked.schema)
    sample = stored(docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
                    .join(F.broadcast(chosen), "id").dropDuplicates(["id"]), "quality-sample")
    fitting, room = [], {good: SAMPLE_BYTES // 2 for good in (False, True)}
    for row in sample.select("id", "good", F.octet_length("text").alias("size")).orderBy(F.xxhash64("id"), "id").collect():
        if row["size"] <= room[row["good"]]:
            room[row["good"]] -= row["size"]
            fitting.append((row["id"],))
    within = F.broadcast(docs.sparkSession.createDataFrame(fitting, sample.select("id").schema))
    texts = sample.join(within, "id", "left_semi").orderBy("id").toPandas()
    if texts["good"].nunique() < 2:
        return None
    return train([t.encode("utf-8") for t in texts["text"]], texts["good"].to_numpy(float), counts[True] / sum(counts.values()))


def quality_score(text: Column, net: QualityNet | None) -> Column:
    """Probability (0 to 1) that a text is of good quality. NULL counts as empty; without a
    network every text scores 0.5."""
    if net is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(net.probabilities([t.encode("utf-8") for t in texts.to_pylist()]), pa.float64())

    return score(F.coalesce(text, F.lit("")))
