"""A quality classifier for documents, co-trained on two views.

One classifier sees a document's words, the other its metadata and layout. In every
round each labels the documents of the corpus that it is sure of, and the other learns
from them. Both are then calibrated on labelled documents held out from training, and
their calibrated scores combined.

Every document is read once, reduced to a few hundred bytes of features, and scored in
every round. Only what is fitted is bounded: `labelled` rows, and for every source and
label `taught` rows that one view teaches the other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landed_margin.llm.shared import stored, table

#: A word, or a run of punctuation.
TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")
#: Slots that sources and languages are hashed to.
SLOTS = 64
#: A document as both views see it: numbers of its telling words (16 bits each), and metadata (32-bit floats).
FEATURES = "doc_id long, source int, words binary, meta binary"


def tokens_of(text: str | None) -> set[str]:
    return set(TOKEN.findall((text or "").lower()))


def layout(text: str | None) -> list[float]:
    """Length, lines, and shares of upper case, digits, symbols and distinct words."""
    text = text or ""
    size, words = max(1, len(text)), text.split()
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    upper = np.count_nonzero((data >= 65) & (data <= 90))
    digits = np.count_nonzero((data >= 48) & (data <= 57))
    letters = np.count_nonzero(data >= 65)
    spaces = np.count_nonzero(data <= 32)
    symbols = len(data) - letters - digits - spaces
    return [np.log1p(len(text)), np.log1p(text.count("\n")), 10 * upper / size, 10 * digits / size, 10 * symbols / size, len(set(words)) / max(1, len(words)), np.log1p(size / max(1, len(words)))]


def metadata(source: int, lang: int, text: str | None) -> np.ndarray:
    row = np.zeros(2 * SLOTS + 7)
    row[[source, SLOTS + lang]] = 1
    row[2 * SLOTS :] = layout(text)
    return row


@dataclass
class Linear:
    """Logistic regression over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def logit(self, x: np.ndarray) -> np.ndarray:
        weights = self.weights / self.scale
        return x @ weights + (self.bias - self.mean @ weights)


def fit(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1e-3, steps: int = 300) -> Linear:
    """Weighted logistic regression by accelerated gradient descent.

    Features are standardised on the way, so that no copy of them is made.
    """
    share = (importance / importance.sum()).astype(x.dtype)
    mean = share @ x
    scale = np.sqrt(np.maximum(share @ np.square(x) - mean**2, 1e-4))

    def forward(v: np.ndarray) -> np.ndarray:
        return x @ (v[:-1] / scale) + (v[-1] - mean @ (v[:-1] / scale))

    def back(errors: np.ndarray) -> np.ndarray:
        return np.append((errors @ x - errors.sum() * mean) / scale, errors.sum())

    probe = np.ones(x.shape[1] + 1, dtype=x.dtype)
    for _ in range(20):
        probe = back(share * forward(probe))
        size = np.linalg.norm(probe)
        probe = probe / max(size, 1e-12)
    step = 1 / (size / 4 + ridge)
    penalty = np.append(np.full(x.shape[1], ridge), 0)
    weights = ahead = np.zeros(x.shape[1] + 1)
    for k in range(steps):
        gradient = back(share * (sigmoid(forward(ahead.astype(x.dtype))) - y).astype(x.dtype)) + penalty * ahead
        new = ahead - step * gradient
        ahead, weights = new + k / (k + 3) * (new - weights), new
    return Linear(mean, scale, weights[:-1].astype(x.dtype), float(weights[-1]))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def views_of(rows: pa.Table | pa.RecordBatch, features: int) -> list[np.ndarray]:
    """The two views of some documents: which telling words they have, and their metadata."""
    words = np.zeros((len(rows), features), dtype=np.float32)
    for place, numbers in enumerate(rows["words"]):
        words[place, np.frombuffer(numbers.as_py(), np.uint16)] = 1
    return [words, np.frombuffer(b"".join(rows["meta"].to_pylist()), np.float32).reshape(len(rows), -1)]


@dataclass
class CoTrained:
    """The two classifiers, and how their logits combine."""

    views: list[Linear]
    calibration: list[Linear]
    combined: Linear

    def scores(self, views: list[np.ndarray]) -> np.ndarray:
        """Probabilities of being acceptable: by words, by metadata, and combined."""
        logits = [c.logit(v.logit(x)[:, None]) for c, v, x in zip(self.calibration, self.views, views)]
        return np.column_stack([*map(sigmoid, logits), sigmoid(self.combined.logit(np.column_stack(logits)))])


def _with_slots(documents: DataFrame) -> DataFrame:
    slot = lambda name: F.pmod(F.xxhash64(F.lower(F.coalesce(name, F.lit("")))), F.lit(SLOTS)).cast("int")
    return documents.select("doc_id", "text", slot("source").alias("source"), slot("lang").alias("lang"))


def telling_words(documents: DataFrame, known: DataFrame, features: int) -> list[str]:
    """The words whose presence in labelled documents tells most about the label; none if a label is missing."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"label": batch["label"], "tokens": [sorted(tokens_of(text)) for text in batch["text"].to_pylist()]})

    sample = stored(documents.select("doc_id", "text").join(known, "doc_id").select("text", "label").mapInArrow(tokens, "label int, tokens array<string>"))
    totals = {row["label"]: row["n"] for row in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not totals.get(0) or not totals.get(1) or totals[0] + totals[1] < 20:
        return []
    rate = lambda label: (F.count_if(F.col("label") == label) + 0.5) / (totals[label] + 1)
    weight = (F.abs(F.log(rate(1) / rate(0))) * F.sqrt(F.count("*"))).alias("weight")
    telling = sample.select("label", F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"), weight).where("n >= 5")
    return [row["token"] for row in telling.orderBy(F.desc("weight"), "token").limit(features).select("token").collect()]


def _reduced(vocabulary: Sequence[str]) -> Callable:
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: number for number, word in enumerate(vocabulary)}
        for batch in batches:
            words, meta = [], []
            for source, lang, text in zip(batch["source"].to_pylist(), batch["lang"].to_pylist(), batch["text"]):
                text = text.as_py()
                words.append(np.array([numbers[token] for token in tokens_of(text) & numbers.keys()], np.uint16).tobytes())
                meta.append(metadata(source, lang, text).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(words, pa.binary()), pa.array(meta, pa.binary())], names=["doc_id", "source", "words", "meta"])

    return reduce


def _sure(models: list[Linear], features: int, sure: float) -> Callable:
    """Documents that a view is sure of, for the other one (`pupil`) to learn from."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                for pupil, model, view in zip((1, 0), models, views_of(batch, features)):
                    p = sigmoid(model.logit(view))
                    for label, certain in ((1, p >= sure), (0, p <= 1 - sure)):
                        found = batch.filter(pa.array(certain))
                        columns = [pa.array(np.full(len(found), value, np.int32)) for value in (pupil, label)]
                        yield pa.RecordBatch.from_arrays([*columns, *found.columns], names=["pupil", "label", *found.schema.names])

    return rows


def co_train(documents: DataFrame, known: DataFrame, features: int, taught: int = 16, rounds: int = 3, sure: float = 0.97) -> CoTrained:
    """Co-train on reduced documents, of which `known` (doc_id, label) are labelled.

    Every fifth labelled document is held out for calibration. Of the others that a
    view is sure of, each round teaches `taught` of every source and label.
    """
    rows = documents.join(F.broadcast(known), "doc_id").orderBy("doc_id").toArrow()
    held = np.arange(len(rows)) % 5 == 0
    train, check = rows.filter(pa.array(~held)), rows.filter(pa.array(held))
    others = documents.join(F.broadcast(known), "doc_id", "left_anti")
    chance = Window.partitionBy("pupil", "label", "source").orderBy(F.xxhash64("doc_id", F.lit("taught")), "doc_id")
    lessons, models = None, []
    for number in range(rounds):
        models = []
        for pupil in (0, 1):
            extra = lessons.filter(pa.array(lessons["pupil"].to_numpy() == pupil)) if lessons else train.slice(0, 0)
            both = pa.concat_tables([part.select(["words", "meta", "label"]) for part in (train, extra)])
            importance = np.append(np.ones(len(train)), np.full(len(extra), 0.3))
            models.append(fit(views_of(both, features)[pupil], both["label"].to_numpy(), importance))
        if number < rounds - 1:
            certain = others.mapInArrow(_sure(models, features, sure), f"pupil int, label int, {FEATURES}")
            lessons = certain.withColumn("place", F.row_number().over(chance)).where(F.col("place") <= taught).drop("place").toArrow()
    one, labels = np.ones(len(check)), check["label"].to_numpy()
    logits = [model.logit(view)[:, None] for model, view in zip(models, views_of(check, features))]
    calibration = [fit(logit, labels, one) for logit in logits]
    return CoTrained(models, calibration, fit(np.hstack([c.logit(logit)[:, None] for c, logit in zip(calibration, logits)]), labels, one))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.5, labelled: int = 6000, features: int = 1500) -> DataFrame:
    """Score every document: doc_id, word_score, metadata_score, score and keep.

    Scores are probabilities of being acceptable; `keep` says whether `score` reaches
    `threshold`. A document is acceptable if its quality is 1 and it isn't toxic. At
    most `labelled` labels are learnt from. Null texts, sources and languages count as
    empty. Repeated rows are scored alike. Without labels of both classes nothing can
    be learnt: all scores are 1. Other columns are ignored.
    """
    acceptable = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min(acceptable).alias("label"))
    known = stored(known.orderBy(F.xxhash64("doc_id", F.lit("sample"))).limit(labelled))
    slots = _with_slots(documents.withColumn("doc_id", F.col("doc_id").cast("long")))
    vocabulary = telling_words(slots, known, features)
    shape = "word_score double, metadata_score double, score double, keep boolean"
    if not vocabulary:
        return slots.select("doc_id", *(F.lit(1.0).alias(name) for name in ("word_score", "metadata_score", "score")), F.lit(True).alias("keep"))
    reduced = stored(slots.mapInArrow(_reduced(vocabulary), FEATURES))
    model = co_train(reduced, known, len(vocabulary))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                found = model.scores(views_of(batch, len(vocabulary))).astype(np.float64)
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "word_score": found[:, 0], "metadata_score": found[:, 1], "score": found[:, 2], "keep": found[:, 2] >= threshold})

    return reduced.mapInArrow(score, f"doc_id long, {shape}")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))
