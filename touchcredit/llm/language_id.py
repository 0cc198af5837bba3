"""Identify languages with string kernels.

A text is the set of its character n-grams of one to three bytes (blended spectrum,
presence only), hashed to ``BINS`` places. The kernel of two texts is the cosine of their
sets. Nyström landmarks turn kernel values into a feature space of fixed size, in which
ridge regression learns one classifier per language against the rest. Prediction is a
product of three matrices for each batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.words import text_bytes

BINS = 8192
#: Labelled texts that the classifiers are fitted on at most, over all languages, and landmarks among them.
SAMPLE_TEXTS = 4000
LANDMARKS = 400
RIDGE = 1e-3
#: Scores are spread by this factor before they are turned into shares of one.
_SHARPNESS = 8.0
_SLICE = 1 << 20
UNKNOWN = "und"

#: Letters in lower case (Latin-1 letters too); every other ASCII character becomes a space.
_FOLD = np.full(256, 0x20, dtype=np.uint8)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def _ngram_set(text: np.ndarray) -> np.ndarray:
    """Which places of the hashed n-gram set a text fills, as 0 and 1."""
    present = np.zeros(BINS, dtype=np.uint8)
    for at in range(0, len(text), _SLICE):
        piece = text[at: at + _SLICE + 2]
        codes = _FOLD[piece]
        capital = np.flatnonzero((piece[:-1] == 0xC3) & (piece[1:] >= 0x80) & (piece[1:] < 0x9F)) + 1
        codes[capital] += 0x20
        codes = codes.astype(np.uint32)
        gram = codes
        present[(gram * np.uint32(0x9E3779B1)) >> np.uint32(19)] = 1
        for size in (2, 3):
            gram = gram[:-1] * np.uint32(257) + codes[size - 1:]
            present[(gram * np.uint32(0x9E3779B1) + np.uint32(size)) >> np.uint32(19)] = 1
    return present


def _ngram_sets(texts: pa.Array) -> np.ndarray:
    data, offset = text_bytes(texts)
    return np.stack([_ngram_set(data[a:b]) for a, b in zip(offset[:-1], offset[1:], strict=True)])


def _unit(sets: np.ndarray) -> np.ndarray:
    sets = sets.astype(np.float32)
    return sets / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    """Landmark sets and the weights that turn kernel values with them into one score per language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, sets: np.ndarray) -> np.ndarray:
        return _unit(sets) @ self.landmarks.T @ self.weights


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from the columns text and lang; rows with either NULL or without letters are left out.

    At most SAMPLE_TEXTS texts are used, spread evenly over the languages and chosen by a hash.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        F.col("lang").cast("string").alias("lang"), "text", F.xxhash64("text").alias("draw"))
    count = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not count:
        return LanguageModel([], np.zeros((0, BINS), dtype=np.float32), np.zeros((0, 0), dtype=np.float32))
    each = max(1, SAMPLE_TEXTS // len(count))
    share = F.create_map(*[F.lit(x) for lang, n in count.items() for x in (lang, min(1.0, 1.5 * each / n))])
    drawn = usable.where((F.col("draw") / F.lit(2.0**64) + 0.5) < share[F.col("lang")])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(_ngram_set(text_bytes(batch["text"].slice(i, 1))[0])).tobytes() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["draw"], pa.array(packed, pa.binary())], ["lang", "draw", "bits"])

    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "bits"))
    sample = drawn.mapInArrow(sets, "lang string, draw long, bits binary").withColumn("rank", rank).where(
        F.col("rank") <= each).orderBy("rank", "lang").toPandas()
    return _fit(sample["lang"].to_numpy(), np.stack([np.unpackbits(np.frombuffer(b, dtype=np.uint8)) for b in sample["bits"]]))


def _fit(lang: np.ndarray, sets: np.ndarray) -> LanguageModel:
    languages = sorted(set(lang))
    unit = _unit(sets)
    landmarks = unit[:LANDMARKS]
    value, vector = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = value > 1e-6 * value[-1]
    whiten = vector[:, kept] / np.sqrt(value[kept])
    features = (unit @ landmarks.T).astype(np.float64) @ whiten
    target = (lang[:, None] == np.array(languages)[None, :]).astype(float)
    balance = 1 / (target.sum(axis=0) @ target.T)
    gram = features.T @ (features * balance[:, None]) + RIDGE * np.eye(features.shape[1])
    weights = np.linalg.solve(gram, features.T @ (target * balance[:, None]))
    return LanguageModel(languages, landmarks, (whiten @ weights).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document, from its whole text.

    NULL texts, texts without a letter, and all texts where the model has no language get
    ``und`` and score 0. Repeated rows are judged each; other columns are ignored.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                best, score = np.full(rows.num_rows, len(model.languages)), np.zeros(rows.num_rows)
                if model.languages:
                    raw = _SHARPNESS * model.scores(_ngram_sets(rows["text"])).astype(np.float64)
                    share = np.exp(raw - raw.max(axis=1, keepdims=True))
                    letters = rows["letters"].to_numpy(zero_copy_only=False)
                    best = np.where(letters, raw.argmax(axis=1), len(model.languages))
                    score = np.where(letters, 1 / share.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(names[best], pa.string()), pa.array(score)],
                                                 ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), letters).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no classifier learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(spark: SparkSession, location: str) -> DataFrame:
    """Language of every document, learned from the labels of three quarters of them."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    model = fit(documents.where(~held_out()))
    return identify_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
