"""Quality classifier: ordinal regression on graded texts with hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeprivacy.llm.word_arrays import PLAIN, SPACES, text_chunks, word_bounds, word_hashes

# Bound on the graded texts that a model learns from.
MOST_RATED = 20_000
BITS = 20
# Words that share a stem of so many bytes share a feature.
STEMS = (4, 5, 6)
# Grades: faulty text, sound but offensive text, sound text.
GRADES = 3
LEAST_CHANCE = 0.5
# A feature is telling if its share of texts differs between one grade and the others by so many standard errors.
LEAST_ERRORS = 9.0
# With few texts the model goes over them more often, until it has taken so many steps.
LEAST_STEPS = 300

# Letters alike, so that a word's shape is its case, digits and signs.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[0x41:0x5B] = ord("A")
SHAPES[0x61:0x7B] = ord("a")
SHAPES[0x80:] = ord("a")
SHAPES[0x30:0x3A] = ord("0")

# Features of a text's shape: for each of four shares the steps it reaches, and the text's length.  They have numbers
# above those of hashed words, so that no word of a very long text is taken for one.
SHARE_STEPS = np.array([0.05, 0.1, 0.2, 0.3, 0.5])
FIRST_MARK = 1 << BITS
SHARE_MARKS = slice(FIRST_MARK, FIRST_MARK + 32)
FIRST_LENGTH = FIRST_MARK + 32
FEATURES = FIRST_MARK + 64


def _shape_marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row, the shares of words that are capitals, end in doubled signs, or hold no letter."""
    starts, ends, counts = word_bounds(data, bounds, SPACES)
    shape = SHAPES[data]
    first, last = shape[starts], shape[ends - 1]
    long = ends - starts > 2
    letter = (first == ord("a")) | (first == ord("A"))
    marks = (
        long & (first == ord("A")) & (shape[np.minimum(starts + 1, len(shape) - 1)] == ord("A")),
        long & (last == shape[ends - 2]) & (last < ord("0")),
        ~letter & (first != ord("0")),
    )
    row = np.repeat(np.arange(len(counts)), counts)
    return tuple(np.bincount(row, weights=m, minlength=len(counts)) / np.maximum(counts, 1) for m in marks)


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per row, the hashed features it has: its distinct words and stems, and steps for shares of odd and repeated words."""
    for _, data, bounds in text_chunks(texts):
        words, counts = word_hashes(data, bounds, PLAIN, STEMS)
        shares = np.stack(_shape_marks(data, bounds)) if len(words) else np.zeros((3, len(counts)))
        ends = np.cumsum(counts)
        for k, (end, n) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True)):
            own = np.unique(words[end - n : end])
            repeats = 1 - len(np.unique(words[end - n : end : 1 + len(STEMS)])) * (1 + len(STEMS)) / n if n else 0
            told = [FIRST_MARK + i * 8 + s for i, share in enumerate([*shares[:, k], repeats - 0.4]) for s in range(np.searchsorted(SHARE_STEPS, share))]
            hashed = np.unique(own >> np.uint64(64 - BITS)).astype(np.int32)
            yield np.concatenate([hashed, np.array([*told, FIRST_LENGTH + min(n, 63).bit_length()], dtype=np.int32)])


@dataclass
class OrdinalModel:
    """Weights shared by all grades, and ascending thresholds between them."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Per score, the chance of reaching each grade above the lowest."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -60, 60)))

    def tails_of(self, texts: pa.Array) -> np.ndarray:
        """Per text, the chance of reaching each grade above the lowest."""
        return self.tails(np.array([self.weights[x].sum() for x in text_features(texts)], dtype=float))


def telling_features(features: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Which hashed features occur clearly more or less often in one grade than in the others.

    Words must prove themselves, as there are a million of them and some differ by
    chance.  The few features of a text's shape always count, so that a model of
    few texts knows faulty ones.
    """
    counts = np.stack(
        [
            np.bincount(np.concatenate([np.zeros(0, np.int32), *(x for x, y in zip(features, grades, strict=True) if y == g)]), minlength=FEATURES)
            for g in range(GRADES)
        ]
    )
    total, out = counts.sum(axis=0), np.zeros(FEATURES, dtype=bool)
    share = (total + 1) / (len(grades) + 2)
    for g in range(GRADES):
        n = (grades == g).sum()
        expected = n * share
        out |= np.abs(counts[g] - expected) > LEAST_ERRORS * np.sqrt(expected * (1 - share) * (1 - n / len(grades)) + 1)
    out[SHARE_MARKS] = True
    return out


def fit_ordinal(features: list[np.ndarray], grades: np.ndarray, epochs: int = 8, batch: int = 128) -> OrdinalModel:
    """Fit a cumulative-link model by adaptive gradient steps in a fixed order.

    Only telling features get a weight; the others could only learn single texts by heart.
    """
    telling = telling_features(features, grades)
    features = [x[telling[x]] for x in features]
    model = OrdinalModel(np.zeros(FEATURES), np.arange(GRADES - 1, dtype=float) - (GRADES - 2) / 2 - 2)
    speed, seen = np.full(FEATURES, 1e-6), np.full(GRADES - 1, 1e-6)
    order = np.random.default_rng(7)
    batches = max(1, len(grades) // batch)
    for _ in range(max(epochs, -(-LEAST_STEPS // batches))):
        for rows in np.array_split(order.permutation(len(grades)), batches):
            flat = np.concatenate([features[r] for r in rows])
            row = np.repeat(np.arange(len(rows)), [len(features[r]) for r in rows])
            scores = np.bincount(row, weights=model.weights[flat], minlength=len(rows))
            below = np.hstack([np.zeros((len(rows), 1)), 1 - model.tails(scores), np.ones((len(rows), 1))])
            y, at = grades[rows], np.arange(len(rows))
            low, high = below[at, y], below[at, y + 1]
            chance = np.maximum(high - low, 1e-9)
            pull = 1 - low - high  # of the loss, by score
            grad = np.bincount(flat, weights=pull[row], minlength=FEATURES) / len(rows)
            used = np.unique(flat)
            g = grad[used] + 1e-5 * model.weights[used]
            speed[used] += g * g
            model.weights[used] -= 0.1 * g / np.sqrt(speed[used])
            move = np.zeros(GRADES - 1)
            np.add.at(move, y[y < GRADES - 1], -(high * (1 - high) / chance)[y < GRADES - 1] / len(rows))
            np.add.at(move, y[y > 0] - 1, (low * (1 - low) / chance)[y > 0] / len(rows))
            seen += move * move
            model.thresholds = np.sort(model.thresholds - 0.1 * move / np.sqrt(seen))
    return model


def rated_texts(documents: DataFrame, ratings: DataFrame, most: int = MOST_RATED) -> DataFrame:
    """(text, grade) of at most ``most`` rated documents, chosen by hash of their id.

    ``ratings`` holds (doc_id, grade) with grades from 0; rows with a null or
    another grade are left out, and a document with several grades has its lowest.
    The chosen ids are few by that bound, so they go to the texts and not the texts to them.
    """
    known = ratings.where(F.col("grade").between(0, GRADES - 1)).groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("grade").cast("int").alias("grade"))


def train_grades(rated: DataFrame) -> OrdinalModel | None:
    """Fit the model on ``rated`` (text, grade); None without at least two different grades.

    Features are made where the texts lie; the driver gets the hashed words of the
    bounded sample and fits the model in seconds.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x.tobytes() for x in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.array(found, type=pa.binary())], ["grade", "features"])

    rows = sorted(rated.mapInArrow(features, "grade int, features binary").collect(), key=lambda r: (r["grade"], bytes(r["features"])))
    grades = np.array([r["grade"] for r in rows], dtype=np.int64)
    if len(np.unique(grades)) < 2:
        return None
    return fit_ordinal([np.frombuffer(r["features"], dtype=np.int32) for r in rows], grades)


def grade_texts(documents: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): expected grade, chance of the top grade, and whether it is kept.

    Without a model every text is kept and both figures are null.  Null and empty text
    is graded by its missing words like any other.  Repeated rows and null ids each
    give a row; an empty table gives none.
    """
    kind = dict(documents.dtypes)["doc_id"]
    schema = f"doc_id {kind}, expected_grade double, top_chance double, kept boolean"
    texts = documents.select("doc_id", "text")
    if model is None:
        return texts.selectExpr("doc_id", "CAST(NULL AS double) expected_grade", "CAST(NULL AS double) top_chance", "true kept")
    shared = documents.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = OrdinalModel(*shared.value)
        for batch in batches:
            tails = own.tails_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= LEAST_CHANCE)],
                ["doc_id", "expected_grade", "top_chance", "kept"],
            )

    return texts.mapInArrow(grade, schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from ``labels`` (doc_id, quality, toxic): 0 for faulty text, 1 for offensive text, 2 for the rest."""
    return labels.select(
        "doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade")
    )


def keep_sound(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with all columns, without those the classifier rejects; every row is judged by its own text."""
    model = train_grades(rated_texts(documents, ratings_of(labels)))
    if model is None:
        return documents
    shared = documents.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.thresholds))

    def sound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = OrdinalModel(*shared.value)
        for batch in batches:
            yield batch.filter(pa.array(own.tails_of(batch.column("text"))[:, -1] >= LEAST_CHANCE))

    return documents.mapInArrow(sound, documents.schema)
