"""Scores texts for toxicity with classifiers trained on confirmed toxic and unlabelled texts.

Nobody confirms that a text is clean, so the training set is a set of toxic texts and a set
of unlabelled ones of which a known share (the prior) is toxic too. The classifiers minimise
the non-negative positive-unlabelled risk: the loss of calling unlabelled texts toxic, less
the part that the toxic ones among them cause, but never below zero.

Words and the beginnings of longer words are the features: those that are clearly more or
less frequent in toxic texts. Beginnings catch forms that the sample lacks. A feature counts
in full from a fiftieth of a text's words on, and less below, so that a long text is not
toxic for one word that it holds by chance. Only the ids of the training sample, the selected
features and their weights in the sample's texts reach the driver, all bounded by
:class:`Settings`.

Defined results: a null or empty text gets the score of a text without any known word;
repeated rows get equal scores; null ids are scored but not learned from; with no toxic
example every score is 0; other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import blocks, of_each_text, texts_of

_WORDS = re.compile(r"[^\W\d_]+").findall
# Letters in the beginning of a word.
BEGINNING = 5
# One in so many words gives a feature its full weight.
FULL_WEIGHT = 50


@dataclass(frozen=True)
class Settings:
    """Bounds of the training sample and of the model."""

    most_toxic: int = 8_000
    most_unlabelled: int = 16_000
    features: int = 1_000
    least_z: float = 4.0
    classifiers: int = 3
    steps: int = 400
    rate: float = 0.1
    decay: float = 1e-4


def features_of(text: str | None) -> dict[str, int]:
    """The words of a text and the beginnings of its longer words, with weights from 1 to 100."""
    found = Counter(_WORDS((text or "").lower()))
    total = found.total()
    for word, n in list(found.items()):
        if len(word) > BEGINNING:
            found[word[:BEGINNING] + "-"] += n
    return {word: min(100, -(-100 * FULL_WEIGHT * n // total)) for word, n in found.items()}


@dataclass(frozen=True)
class Model:
    """Feature weights and a bias for each classifier."""

    words: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: str | None) -> float:
        """The mean probability that the text is toxic."""
        if not len(self.bias):
            return 0.0
        known = sorted((self.words[w], n / 100) for w, n in features_of(text).items() if w in self.words)
        values = np.array([n for _, n in known])
        return float(_sigmoid(self.bias + self.weights[:, [k for k, _ in known]] @ values).mean())


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_classifier(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, toxic: np.ndarray,
                     n_features: int, prior: float, settings: Settings, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradient descent (Adam) on the non-negative risk with the sigmoid's log loss.

    ``rows`` and ``columns`` are the places of ``values`` in the sample's feature matrix, which
    is zero elsewhere; ``weight`` is how often each text counts.
    """
    w = np.zeros(n_features + 1)
    first, second = np.zeros_like(w), np.zeros_like(w)
    p_share = np.where(toxic, weight, 0) / weight[toxic].sum()
    u_share = np.where(toxic, 0, weight) / weight[~toxic].sum()
    for step in range(1, settings.steps + 1):
        z = w[-1] + np.bincount(rows, w[columns] * values, minlength=len(toxic))
        p = _sigmoid(z)
        loss_clean = np.logaddexp(0, z)  # of calling a text clean
        clean_risk = (u_share * loss_clean).sum() - prior * (p_share * loss_clean).sum()
        slope = -prior * p_share * (1 - p)
        if clean_risk >= 0:
            slope = slope + (u_share - prior * p_share) * p
        else:  # over-fitted: step back up on the clean part only
            slope = -(u_share - prior * p_share) * p
        gradient = np.append(np.bincount(columns, slope[rows] * values, minlength=n_features), slope.sum())
        gradient[:-1] += settings.decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient ** 2
        w -= settings.rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w[:-1], w[-1]


def _features(sample: DataFrame) -> DataFrame:
    """``(toxic, features)``: the features of each sampled text and their weights."""
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            features = [sorted(features_of(t).items()) for t in texts_of(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array(features, pa.map_(pa.string(), pa.int32()))],
                names=["toxic", "features"])

    return sample.select("toxic", "text").mapInArrow(split, "toxic boolean, features map<string,int>")


def train(docs: DataFrame, labels: DataFrame, settings: Settings = Settings(),
          prior: float | None = None) -> Model:
    """Learns from ``labels (doc_id, toxic)`` and the texts of ``docs (doc_id, text)``.

    Texts whose label is 1 are the toxic examples; the unlabelled ones are drawn from all texts. ``prior``
    defaults to the share of toxic texts among the labelled ones.
    """
    spark = docs.sparkSession
    none = Model({}, np.zeros((0, 0)), np.zeros(0))
    marks = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")))
    total, confirmed = marks.agg(F.count("*"), F.count_if("toxic")).first()
    if not confirmed:
        return none
    prior = confirmed / total if prior is None else prior
    order = F.xxhash64("doc_id")
    toxic = marks.where("toxic").orderBy(order, "doc_id").limit(settings.most_toxic)
    # Drawn from all texts, confirmed ones included, so that the prior holds for them.
    rest = (docs.select("doc_id", F.lit(False).alias("toxic")).where("doc_id is not null")
            .orderBy(order, "doc_id").limit(settings.most_unlabelled))
    # At most most_toxic + most_unlabelled ids.
    ids = spark.createDataFrame(toxic.unionByName(rest).toPandas().drop_duplicates(), "doc_id long, toxic boolean")
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    sample = _features(texts).persist()
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        sample.unpersist()
        return none
    n_toxic, n_rest = sizes[True], sizes[False]
    z = F.expr(f"(t / {n_toxic}D - u / {n_rest}D) / sqrt((t + u + 1D) / {n_toxic + n_rest}D "
               f"* (1D / {n_toxic} + 1D / {n_rest}))")
    telling = (sample.select("toxic", F.explode("features").alias("word", "n")).groupBy("word")
               .agg(F.expr("sum(if(toxic, n, 0)) / 100D").alias("t"), F.expr("sum(if(toxic, 0, n)) / 100D").alias("u"))
               .withColumn("z", F.abs(z)).where((F.col("z") >= settings.least_z) & (F.col("t") + F.col("u") > 2))
               .orderBy(F.desc("z"), "word").limit(settings.features))
    words = {r["word"]: i for i, r in enumerate(telling.select("word").collect())}
    known = F.udf(lambda found: [x for i, n in sorted((words[w], n) for w, n in found.items() if w in words)
                                 for x in (i, n)], "array<int>")
    table = sample.select("toxic", known("features").alias("known")).toPandas()
    sample.unpersist()
    # Equal whatever the order in which the tasks returned their rows.
    table = table.iloc[sorted(range(len(table)), key=lambda i: (table.toxic[i], list(table.known[i])))]
    is_toxic = table.toxic.to_numpy(bool)
    rows = np.repeat(np.arange(len(table)), table.known.map(len) // 2)
    columns, values = np.array([x for found in table.known for x in found], np.int64).reshape(-1, 2).T
    fits = []
    for seed in range(settings.classifiers):
        weight = np.random.default_rng(seed).poisson(1, len(table)) + 0.01
        fits.append(train_classifier(rows, columns, values / 100, is_toxic, len(words), prior, settings, weight))
    return Model(words, np.array([w for w, _ in fits]), np.array([b for _, b in fits]))


def score_of(text: Column, model: Model) -> Column:
    """The toxicity of a text, from 0 to 1."""
    return of_each_text(model.score, pa.float64(), text)
