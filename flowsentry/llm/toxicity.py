"""Toxicity scores from a bag of subwords.

A word is the average of vectors for its byte n-grams, a text the average of
its words, and a linear softmax tells the classes apart; vectors and softmax
are trained together.  A misspelt or inflected word that training never saw
shares most n-grams with one that it did see.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ..sources.tables import read_table
from .blocks import flat
from .hashing import Spans, mix, word_bounds, word_hashes
from .shingles import FOLDED

# At most this many labelled documents of each class are learnt from, chosen by a hash of their key.
DOCS_PER_CLASS = 2000
BUCKETS = 1 << 17
DIMENSIONS = 4
NGRAMS = (3, 4, 5, 6)
PASSES = 6
BATCH = 64
RATE = 0.03
# N-grams in fewer of the sample's texts than this share are not learnt: they would only tell texts apart.
LEAST_SHARE = 0.012
# A word is a small part of its text; inputs are scaled up so that training moves at a useful pace.
SCALE = 200.0
_TEXT_BYTES = 2 << 20
_MOST_WORDS = 3_000_000


class Model(NamedTuple):
    """What each n-gram bucket adds to a text's log-odds, and the log-odds of a text without words."""

    weights: np.ndarray
    bias: float


def _ngrams(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word's n-grams, with marks for its ends, word by word; and where each word's begin."""
    size = end - start + 2
    at = np.concatenate(([0], np.cumsum(size)))
    marked = np.full(at[-1], np.uint64(0x9FB21C651E98DF25))
    inner = np.ones(at[-1], dtype=bool)
    inner[at[:-1]] = inner[at[1:] - 1] = False
    marked[at[1:] - 1] = np.uint64(0x2545F4914F6CDD1D)
    marked[inner] = FOLDED[data[np.arange(len(marked) - 2 * len(start))
                                + np.repeat(start - (at[:-1] - 2 * np.arange(len(start))), size - 2)]]
    word = np.repeat(np.arange(len(start)), size)
    spans, grams, owners = Spans(marked), [], []
    for n in NGRAMS:
        found = spans.windows(n)
        inside = word[:len(found)] == word[n - 1:n - 1 + len(found)]
        grams.append((found[inside] % np.uint64(BUCKETS)).astype(np.int32))
        owners.append(word[:len(found)][inside])
    grams, owners = np.concatenate(grams), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return grams[order], np.searchsorted(owners[order], np.arange(len(start) + 1))


def _distinct_words(data: np.ndarray, bounds: np.ndarray):
    start, end = word_bounds(data, bounds)
    distinct, example, which = np.unique(word_hashes(data, start, end, FOLDED), return_index=True, return_inverse=True)
    return distinct, start[example], end[example], which, np.searchsorted(start, bounds)


def _sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum of each stretch of rows, zero for empty ones."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[edges[1:]] - total[edges[:-1]]


def sparse_row(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text, and the share of the text in each."""
    data, bounds = flat(pa.array([text], pa.large_string()))
    _, start, end, which, _ = _distinct_words(data, bounds)
    if not len(which):
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.float32)
    grams, cuts = _ngrams(data, start, end)
    size = np.diff(cuts)
    times = np.bincount(which, minlength=len(start)) / np.maximum(size, 1) / len(which)
    part = np.bincount(grams, np.repeat(times, size))
    used = np.flatnonzero(part)
    return used.astype(np.int32), part[used].astype(np.float32)


def fit(texts: list[str], labels: np.ndarray, weights: np.ndarray, passes: int = PASSES) -> Model:
    """Train on labelled texts (0 or 1) with a weight each; without both classes the score is constant."""
    return fit_rows([sparse_row(t) for t in texts], labels, weights, passes)


def fit_rows(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weights: np.ndarray,
             passes: int = PASSES) -> Model:
    """The same for texts given as sparse rows."""
    labels, weights = np.asarray(labels, dtype=np.float64), np.asarray(weights, dtype=np.float64)
    share = (weights @ labels + 0.5) / (weights.sum() + 1)
    bias = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return Model(np.zeros(BUCKETS, dtype=np.float32), bias)
    used_by = np.bincount(np.concatenate([r[0] for r in rows]), minlength=BUCKETS)
    scale = np.where(used_by >= max(2, LEAST_SHARE * len(rows)), SCALE, 0.0)
    return _train(rows, scale, labels, weights / weights.mean(), bias, passes)


def _train(rows: list, scale: np.ndarray, labels: np.ndarray, weights: np.ndarray, bias: float, passes: int) -> Model:
    """Vectors and softmax together, by Adam over small batches; n-grams of ``scale`` 0 stay out."""
    random = np.random.default_rng(0)
    vectors = random.normal(0, 0.1, (DIMENSIONS, BUCKETS))
    softmax = random.normal(0, 0.1, (DIMENSIONS, 2))
    offset = np.array([0.0, bias])
    state = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, offset)]
    target = np.stack([1 - labels, labels], axis=1)
    step, steps = 0, passes * -(-len(rows) // BATCH)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), BATCH):
            batch, step = order[at:at + BATCH], step + 1
            bucket, part = (np.concatenate(x) for x in zip(*(rows[i] for i in batch)))
            part = part * scale[bucket]
            text_of = np.repeat(np.arange(len(batch)), [len(rows[i][0]) for i in batch])
            text = np.stack([np.bincount(text_of, part * v[bucket], len(batch)) for v in vectors], axis=1)
            logits = text @ softmax + offset
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - target[batch]) * weights[batch, None] / len(batch)
            back = softmax @ error.T
            slope = np.stack([np.bincount(bucket, part * b[text_of], BUCKETS) for b in back])
            slopes = (slope, text.T @ error, error.sum(axis=0))
            rate = RATE * (1 - (step - 1) / steps)
            for value, slope, (mean, square) in zip((vectors, softmax, offset), slopes, state):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                value -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(((softmax[:, 1] - softmax[:, 0]) @ vectors * scale).astype(np.float32), float(offset[1] - offset[0]))


class Scorer:
    """Applies a model; remembers what each word seen so far adds."""

    def __init__(self, model: Model):
        self.model = model
        self.words, self.adds = np.zeros(0, dtype=np.uint64), np.zeros(0)

    def _learn(self, data: np.ndarray, words: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        new = np.ones(len(words), dtype=bool)
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            new = self.words[at] != words
        picked = np.flatnonzero(new)
        for i in np.split(picked, np.flatnonzero(np.diff(np.cumsum((end - start)[picked]) >> 16)) + 1):
            if len(i):
                grams, cuts = _ngrams(data, start[i], end[i])
                adds = _sums(self.model.weights[grams], cuts) / np.maximum(np.diff(cuts), 1)
                self.words, self.adds = np.append(self.words, words[i]), np.append(self.adds, adds)
        order = np.argsort(self.words)
        self.words, self.adds = self.words[order], self.adds[order]

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each text."""
        if len(self.words) > _MOST_WORDS:
            self.words, self.adds = self.words[:0], self.adds[:0]
        words, start, end, which, edges = _distinct_words(data, bounds)
        total = np.zeros(len(bounds) - 1)
        if len(words):
            self._learn(data, words, start, end)
            total = _sums(self.adds[np.searchsorted(self.words, words)][which], edges) / np.maximum(np.diff(edges), 1)
        return 1 / (1 + np.exp(-np.clip(total + self.model.bias, -700, 700)))


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          per_class: int = DOCS_PER_CLASS) -> Model:
    """Fit on a bounded sample of labelled documents; rows without key, text or label are passed over.

    Tasks turn the sample's texts into sparse rows, one task trains on these, and
    only the model comes to the driver.
    """
    known = labels.select(F.col(key).cast("long").alias("key"), F.col(label).cast("int").alias("label"))
    known = known.filter("key IS NOT NULL AND label IN (0, 1)")
    total = dict(known.groupBy("label").count().collect())
    picked = [known.filter(F.col("label") == value).orderBy(F.xxhash64("key"), "key").limit(per_class)
              for value in sorted(total)]
    if not picked:
        return fit([], np.zeros(0), np.zeros(0))
    chosen = picked[0] if len(picked) == 1 else picked[0].unionByName(picked[1])
    body = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("text IS NOT NULL")

    def to_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [sparse_row(t.as_py()) for t in batch["text"]]
            yield pa.record_batch({"key": batch["key"], "label": batch["label"],
                                   "bucket": pa.array([r[0].tobytes() for r in rows], pa.binary()),
                                   "part": pa.array([r[1].tobytes() for r in rows], pa.binary())})

    def train(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("key", "bucket", "part")])
        value = table["label"].to_numpy()
        weight = np.array([total.get(v, 0) / max(1, (value == v).sum()) for v in (0, 1)])
        rows = [(np.frombuffer(b, np.int32), np.frombuffer(p, np.float32))
                for b, p in zip(table["bucket"].to_pylist(), table["part"].to_pylist())]
        model = fit_rows(rows, value, weight[value])
        return pa.table({"weights": pa.array([model.weights.tobytes()], pa.binary()), "bias": [model.bias]})

    rows = body.join(chosen.distinct(), "key").select("key", "text", "label").mapInArrow(
        to_rows, "key long, label int, bucket binary, part binary")
    found = rows.groupBy().applyInArrow(train, "weights binary, bias double").first()
    if found is None:
        return fit([], np.zeros(0), np.zeros(0))
    return Model(np.frombuffer(found["weights"], np.float32), found["bias"])


def score_texts(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability of toxicity; null texts count as empty."""
    columns = [c for c in docs.columns if c != into]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            data, bounds = flat(batch.column(columns.index(text)).fill_null(""))
            row = 0
            while row < len(batch):
                stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + _TEXT_BYTES, "right")) - 1)
                found = scorer.scores(data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
                part = batch.slice(row, stop - row)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*columns, into])
                row = stop

    rows = docs.select(*[F.col(f"`{c}`") for c in columns])
    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField(into, DoubleType())]))


def fold(key: str = "doc_id"):
    """A fifth of all keys, by checksum, is held out from learning."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document of the corpus; labels of the held-out fifth are not used."""
    docs = read_table(spark, data_dir, "documents")
    model = learn(docs, read_table(spark, data_dir, "labels").filter(~fold()))
    scored = score_texts(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", fold().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
