"""A hidden Markov language model, trained by Baum-Welch over all partitions.

Hidden states emit word classes, and classes emit words. Each of the most frequent words is
a class of its own; the others share classes by their endings. The model's size is therefore
fixed, while the word counts behind it grow with the corpus and stay in a distributed table.
Only counts of frequent words, up to a stated number, are sent to the tasks; the other words
of each text are looked up by a join.

In every training step the tasks run the forward-backward recursion over their texts, cut
into stretches of equal length, and return expected counts, which are summed by Spark. A
text's score is its exact probability under the model, from the scaled forward recursion
over the whole text.

Words are split at ASCII white space, A-Z count as a-z, and each text ends in an end token.
Defined results: a null or empty text is the end token alone; repeated rows get equal
scores; other columns are ignored; without training texts all words are unknown.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import blocks, bytes_of, lists_of, stored

# No word is empty, so the empty string stands for the end of a text.
END = b""
SMOOTHING = 0.1


@dataclass(frozen=True)
class Settings:
    """``states`` of the model; ``own`` words with a class of their own and ``shared`` classes
    for the others; ``frequent`` words at most are looked up without a join."""

    states: int = 8
    own: int = 2_000
    shared: int = 500
    frequent: int = 400_000
    steps: int = 5
    stretch: int = 128


def word_key(word: bytes) -> int:
    """A word's signed 64-bit hash."""
    value = xxhash.xxh3_64_intdigest(word)
    return value - (1 << 64) if value >> 63 else value


def ending_class(word: bytes, shared: int) -> int:
    return zlib.crc32(word[-3:]) % shared


def word_counts(texts: DataFrame, settings: Settings) -> DataFrame:
    """``(word, ending, n)``: how often each word occurs, the end token included."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(list(map(word_key, counts)), pa.int64()),
                 pa.array([ending_class(w, settings.shared) for w in counts], pa.int32()),
                 pa.array(list(counts.values()), pa.int64())], names=["word", "ending", "n"])

        counts = Counter()
        for batch in blocks(batches, "text"):
            for text in bytes_of(batch, "text"):
                counts.update(text.lower().split())
            counts[END] += batch.num_rows
            if len(counts) > 500_000:
                yield rows()
                counts = Counter()
        if counts:
            yield rows()

    return texts.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word", "ending").agg(
        F.sum("n").alias("n"))


@dataclass(frozen=True)
class Lexicon:
    """The frequent words by hash, their counts and classes; the first classes are the shared ones."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    n_classes: int
    shared: int


def frequent_words(counts: DataFrame, settings: Settings) -> Lexicon:
    """The words above the least count that keeps them within ``settings.frequent``."""
    sizes = counts.groupBy("n").count().orderBy(F.desc("n")).limit(settings.frequent).toPandas()
    kept = sizes.n[sizes["count"].cumsum() <= settings.frequent]
    least = int(kept.min()) if len(kept) else 1 << 62
    table = (counts.where((F.col("n") >= least) | (F.col("word") == word_key(END))).toPandas()
             .sort_values(["n", "word"], ascending=[False, True], ignore_index=True))
    own = (np.arange(len(table)) < settings.own) | (table.word == word_key(END)).to_numpy()
    classes = np.where(own, settings.shared + np.cumsum(own) - 1, table.ending)
    order = np.argsort(table.word.to_numpy())
    return Lexicon(table.word.to_numpy()[order], table.n.to_numpy()[order], classes[order],
                   settings.shared + int(own.sum()), settings.shared)


class _Places(dict):
    """Words and their places in the lexicon; for others, -1 less their class."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> int:
        if len(self) > 400_000:
            self.clear()
        words, key = self.lexicon.words, word_key(word)
        place = int(np.searchsorted(words, key))
        if place == len(words) or words[place] != key:
            place = -1 - ending_class(word, self.lexicon.shared)
        self[word] = place
        return place


_SEQUENCE = ("doc_id long, training boolean, classes array<int>, n_tokens long, n_known long, own_log double, "
             "log double, rare array<long>")


def class_sequences(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Each text's classes, the logarithms of its frequent words' counts and its rare words."""
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = shared.value
        places = _Places(lexicon)
        if not len(lexicon.words):
            log_count, own, classes = np.zeros(1), np.zeros(1, bool), np.zeros(1, np.int64)
        else:
            log_count = np.log10(lexicon.counts + SMOOTHING)
            own, classes = lexicon.classes >= lexicon.shared, lexicon.classes
        for batch in blocks(batches, "text", 4 << 20):
            found = []
            for text in bytes_of(batch, "text"):
                words = [*text.lower().split(), END]
                place = np.fromiter(map(places.__getitem__, words), np.int64, len(words))
                frequent, known = place >= 0, np.maximum(place, 0)
                logs = np.where(frequent, log_count[known], 0)
                found.append((np.where(frequent, classes[known], -1 - place), len(words), int(frequent.sum()),
                              logs[frequent & own[known]].sum(), logs.sum(),
                              [word_key(words[i]) for i in np.flatnonzero(~frequent).tolist()]))
            columns = list(zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("training"),
                 lists_of(np.concatenate(columns[0]), map(len, columns[0]), pa.int32()),
                 pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.float64()),
                 pa.array(columns[4], pa.float64()), pa.array(columns[5], pa.list_(pa.int64()))],
                names=["doc_id", "training", "classes", "n_tokens", "n_known", "own_log", "log", "rare"])

    return texts.select("doc_id", "training", "text").mapInArrow(look_up, _SEQUENCE)


@dataclass(frozen=True)
class Model:
    """Start probabilities of texts and of later stretches, transitions, and emissions by class."""

    start: np.ndarray
    later: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def first_model(class_counts: np.ndarray, states: int) -> Model:
    """States that rarely change and differ a little in what they emit."""
    emit = (class_counts + SMOOTHING)[:, None] * np.random.default_rng(7).lognormal(0, 0.5, (len(class_counts), states))
    even = np.full(states, 1 / states)
    return Model(even, even, np.full((states, states), 0.05 / states) + 0.95 * np.eye(states), emit / emit.sum(axis=0))


def expected_counts(model: Model, stretches: list[np.ndarray], first: np.ndarray) -> np.ndarray:
    """Expected starts, later starts, transitions and emissions in stretches of classes,
    in the layout of :func:`_unpack`. ``first`` marks those that begin a text."""
    n, k = model.emit.shape
    lengths = np.array([len(s) for s in stretches])
    seen = np.full((lengths.max(), len(stretches)), n)
    for i, stretch in enumerate(stretches):
        seen[:len(stretch), i] = stretch
    # Places after the end emit a class that says nothing.
    emit = np.vstack([model.emit, np.ones(k)]).astype(np.float32)[seen]
    move = model.move.astype(np.float32)
    ahead = np.empty_like(emit)
    scale = np.empty(seen.shape, np.float32)
    state = np.where(first[:, None], model.start, model.later).astype(np.float32)
    for t in range(len(seen)):
        state = (state @ move if t else state) * emit[t]
        scale[t] = state.sum(axis=1)
        state = state / scale[t][:, None]
        ahead[t] = state
    back = np.ones_like(state)
    after = np.empty_like(emit)  # emission and what follows it, scaled
    both = np.empty_like(emit)
    for t in range(len(seen) - 1, -1, -1):
        both[t] = ahead[t] * back
        after[t] = emit[t] * back / scale[t][:, None]
        back = after[t] @ move.T
    inside = (np.arange(len(seen))[1:, None] < lengths).ravel()
    moves = move * (ahead[:-1].reshape(-1, k)[inside].T @ after[1:].reshape(-1, k)[inside])
    emitted = np.stack([np.bincount(seen.ravel(), both[..., s].ravel(), n + 1)[:n] for s in range(k)], axis=1)
    return np.concatenate([both[0][first].sum(axis=0), both[0][~first].sum(axis=0), moves.ravel(), emitted.ravel()])


def _unpack(counts: np.ndarray, states: int) -> Model:
    """The most likely model for expected counts, with a little of every count added."""
    counts = counts + 1e-3
    start, later, move, emit = np.split(counts, np.cumsum([states, states, states ** 2]))
    move, emit = move.reshape(states, states), emit.reshape(-1, states)
    return Model(start / start.sum(), later / later.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def improved(model: Model, sequences: DataFrame, stretch: int) -> Model:
    """One Baum-Welch step over all sequences."""
    shared = sequences.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = 0, [], 0

        def add() -> np.ndarray:
            held.sort(key=lambda s: len(s[0]))
            return total + expected_counts(shared.value, [s for s, _ in held], np.array([f for _, f in held]))

        for batch in batches:
            column = batch.column("classes")
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                for place in range(a, b, stretch):
                    held.append((values[place:min(b, place + stretch)], place == a))
                    size += len(held[-1][0])
                    if size > 200_000:
                        total, held, size = add(), [], 0
        if held:
            total = add()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["counts"])

    sums = (sequences.select("classes").mapInArrow(expect, "counts array<double>")
            .select(F.posexplode("counts").alias("place", "n")).groupBy("place").agg(F.sum("n").alias("n")).toPandas())
    return _unpack(sums.sort_values("place").n.to_numpy(), states) if len(sums) else model


def log_likelihoods(model: Model, sequences: list[np.ndarray]) -> np.ndarray:
    """The log10 probability of each class sequence, by the scaled forward recursion."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    lengths = np.array([len(sequences[i]) for i in order])
    values, begin = np.concatenate([sequences[i] for i in order]), np.cumsum(lengths) - lengths
    state, result = np.tile(model.start, (len(order), 1)), np.zeros(len(order))
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    for t, n in enumerate(active.tolist()):
        state = (state[:n] @ model.move if t else state[:n]) * model.emit[values[begin[:n] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        result[:n] += np.log10(scale)
    out = np.empty_like(result)
    out[order] = result
    return out


def score_texts(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Trains on the rows of ``docs (doc_id, text, training)`` marked as training and scores all.

    Returns ``(doc_id, training, n_tokens, n_known, train_tokens, base_score, score)``:
    ``base_score`` is the smoothed unigram log10 probability, ``score`` the model's.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "training", "text")
    counts = stored(word_counts(docs.where("training"), settings), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    lexicon = frequent_words(counts, settings)
    own = [int(w) for w in lexicon.words[lexicon.classes >= lexicon.shared]]
    sequences = stored(class_sequences(docs, lexicon).withColumn("row", F.monotonically_increasing_id()),
                       "class-sequences")
    members = counts.where(~F.col("word").isin(own)).groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    class_counts = np.zeros(max(1, lexicon.n_classes))
    # What the counts of a shared class's words, known or not, add up to.
    log_mass = np.full(len(class_counts), math.log10(SMOOTHING))
    log_mass[lexicon.shared:] = 0
    for ending, n, words in members:
        class_counts[ending] = n
        log_mass[ending] = math.log10(n + SMOOTHING * (words + 1))
    mask = lexicon.classes >= lexicon.shared
    class_counts[lexicon.classes[mask]] = lexicon.counts[mask]
    model = first_model(class_counts, settings.states)
    for _ in range(settings.steps):
        model = improved(model, sequences.where("training"), settings.stretch)
    shared = docs.sparkSession.sparkContext.broadcast((model, log_mass))

    def forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, log_mass = shared.value
        for batch in batches:
            column = batch.column("classes")
            values, ends = column.values.to_numpy(), column.offsets.to_numpy()
            texts = [values[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            mass = np.array([log_mass[t].sum() for t in texts])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(log_likelihoods(model, texts) - mass)],
                names=[*kept, "class_score"])

    kept = ["row", "doc_id", "training", "n_tokens", "n_known", "own_log", "log"]
    scored = sequences.select(*kept, "classes").mapInArrow(
        forward, "row long, doc_id long, training boolean, n_tokens long, n_known long, own_log double, log double, "
                 "class_score double")
    rare = (sequences.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
            .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_log"),
                                F.count("n").alias("rare_known")))
    log = F.col("log") + F.coalesce("rare_log", F.lit(0.0))
    mass = math.log10(total + SMOOTHING * (distinct + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (log - F.col("n_tokens") * mass).alias("base_score"),
        (log - F.col("own_log") + F.col("class_score")).alias("score"))
