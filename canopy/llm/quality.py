"""Quality classifier: random-indexing word vectors and a two-layer network.

Every word has a sparse random index vector.  Its word vector adds up the index vectors of
the words around it in the training texts, so words that are used alike get alike vectors.
Words share a fixed number of slots by hash, which bounds the model for any vocabulary.  A
word's shape (letters, capitals, digits, marks) and repetition are words of their own.  A
document's vector is the mean over all its words; a two-layer network turns it into a
probability, whose temperature is set on rows that the network hasn't seen.

Fitting takes at most ``sample_rows`` labelled texts (a documented bound, chosen by hash), so it
runs in one place.  Scoring reads every whole text where it lies, with no shuffle.

Defined results: null and empty texts have the zero vector and get its probability; rows
without a label aren't learned from; repeated rows score alike; an empty table to score
gives an empty result, and one label alone, or no rows, gives its share as every score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.arrow import map_batches, raw_texts_of
from canopy.llm.vocabulary import ChunkTable

SLOTS, WIDTH, NONZERO = 1 << 14, 64, 6
#: Slots of the shapes follow those of the words; the last one marks repeated word pairs.
SHAPES = 1 << 10
_RUN = re.compile(rb"(.)\1+", re.S)
_SHAPE = bytes.maketrans(
    bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(48, 58)) + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)


def _slots_of(word: bytes) -> int:
    """The slots of a word and of its shape, as one number."""
    shape = _RUN.sub(rb"\1", word.translate(_SHAPE))
    return zlib.crc32(word) % SLOTS * SHAPES + zlib.crc32(shape) % (SHAPES - 1)


_words = ChunkTable(_slots_of)


def word_slots(text: bytes) -> np.ndarray:
    """Combined slots of all words of a text."""
    words = text.split()
    return np.fromiter(map(_words.__getitem__, words), np.int64, len(words))


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero parts of each slot's index vector."""
    random = np.random.default_rng(7)
    shape = (SLOTS + SHAPES, NONZERO)
    return random.integers(0, WIDTH, shape), random.choice(np.array([-1.0, 1.0]), shape)


def word_vectors(texts: list[np.ndarray]) -> np.ndarray:
    """Random-indexing vectors of all slots, learned from the texts' neighbouring words."""
    places, signs = index_vectors()
    vectors = np.zeros((SLOTS + SHAPES) * WIDTH)
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        words = np.concatenate([np.r_[text, -1] for text in part])  # -1 keeps texts apart
        for distance in (1, 2):
            for a, b in ((words[:-distance], words[distance:]), (words[distance:], words[:-distance])):
                both = (a >= 0) & (b >= 0)
                word, near = a[both] // SHAPES, b[both] // SHAPES
                cells = word[:, None] * WIDTH + places[near]
                vectors += np.bincount(cells.ravel(), signs[near].ravel(), len(vectors))
    vectors = vectors.reshape(-1, WIDTH)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    own = np.zeros_like(vectors)
    np.add.at(own, (np.arange(len(own))[:, None], places), signs)
    return (vectors + own / np.sqrt(NONZERO)).astype(np.float32)


def document_vector(slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector and the mean shape vector, with the share of repeated word pairs."""
    if not len(slots):
        return np.zeros(2 * WIDTH + 2, np.float32)
    words, shapes = np.divmod(slots, SHAPES)
    pairs = np.sort(words[:-1] * SLOTS + words[1:])
    again = np.count_nonzero(pairs[1:] == pairs[:-1]) / len(slots)
    marked = vectors[SLOTS + shapes].mean(axis=0) + np.float32(again) * vectors[-1]
    return np.concatenate([vectors[words].mean(axis=0), marked, [again, 1 / len(slots)]])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class QualityModel:
    """Word vectors, input scaling, two layers and a temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float = 1.0

    def logits(self, documents: np.ndarray) -> np.ndarray:
        inputs = (documents - self.mean) / self.scale
        return np.tanh(inputs @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probability(self, documents: np.ndarray) -> np.ndarray:
        """The calibrated probability of label 1."""
        return _sigmoid(self.logits(documents) / self.temperature)


def _fit_network(x: np.ndarray, y: np.ndarray, units: int, epochs: int) -> list[np.ndarray]:
    """Weights of the two layers after Adam steps on mini-batches of the log loss."""
    random = np.random.default_rng(3)
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), np.zeros(units), np.zeros(1)]
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(epochs):
        order = random.permutation(len(x))
        for at in range(0, len(x), 64):
            part, step = order[at : at + 64], step + 1
            hidden = np.tanh(x[part] @ weights[0] + weights[1])
            error = (_sigmoid(hidden @ weights[2] + weights[3]) - y[part]) / len(part)
            back = error[:, None] * weights[2] * (1 - hidden**2)
            slopes = [x[part].T @ back + 1e-4 * weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for i, slope in enumerate(slopes):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                rate = 3e-3 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
                weights[i] = weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
    return weights


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000, units: int = 32, epochs: int = 12) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label), joined by ``doc_id``.

    At most ``sample_rows`` labels take part: those with the smallest hashed ids.
    """
    known = labels.select("doc_id", F.col("label").cast("int")).dropna()
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "label", "text").toPandas()
    rows = rows.sort_values(["doc_id", "label"], kind="stable")
    texts = [word_slots((text or "").encode()) for text in rows["text"]]
    y = rows["label"].to_numpy(float)
    vectors = word_vectors(texts)
    x = np.array([document_vector(text, vectors) for text in texts]).reshape(-1, 2 * WIDTH + 2)
    if len(set(y)) < 2:
        share = y.mean() if len(y) else 0.5
        flat = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        inputs = x.shape[1]
        return QualityModel(vectors, np.zeros(inputs), np.ones(inputs), np.zeros((inputs, 1)), np.zeros(1), np.zeros(1), flat)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-4
    held = np.arange(len(y)) % 5 == 0
    if len(set(y[~held])) < 2 or len(y) < 50:
        held[:] = False
    weights = _fit_network(((x - mean) / scale)[~held], y[~held], units, epochs)
    model = QualityModel(vectors, mean, scale, weights[0], weights[1], weights[2], float(weights[3][0]))
    if not held.any():
        return model
    logits, truth = model.logits(x[held]), y[held]
    choices = np.geomspace(0.25, 8, 61)
    odds = [np.logaddexp(0, np.where(truth > 0, -logits, logits) / t).mean() for t in choices]
    return QualityModel(**{**vars(model), "temperature": float(choices[int(np.argmin(odds))])})


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``: the probability that a text is of good quality.

    Other columns pass through; a column that is already named ``score`` is replaced.
    """
    docs = docs.drop("score")
    place = docs.columns.index("text")
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(model)  # SLOTS + SHAPES vectors at any scale

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = raw_texts_of(part.column(place))
                vectors = np.array([document_vector(word_slots(text), model.vectors) for text in texts])
                columns = [*part.columns, pa.array(model.probability(vectors), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return map_batches(docs, scored, ", ".join([*fields, "score double"]))
