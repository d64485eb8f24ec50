"""Identify languages with multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and non-letters are replaced with blanks. Training pre-aggregates n-gram
counts within each task and shuffles only those counts. The log-probability matrix is size-checked
and broadcast, so scoring is a sparse product with each batch's n-grams and needs no shuffle.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.llm.arrays import (
    lengths_to_offsets,
    slices_by_bytes,
    split_batches,
    to_python_values,
)
from milieu.llm.corpus import (
    document_id,
    read_corpus,
    unique_column_name,
    document_text,
)
from milieu.llm.stages import BatchIterator, cache_per_worker

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 << 20

_BATCH_BYTES = 2 << 20
_STRETCH = 1 << 16
_LANGUAGE_BLOCK_SIZE = 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CharNgramHasher:
    """Hashes n-grams of 1 to ``max_order`` characters into ``2 ** bits`` buckets.

    N-grams with no letters map to bucket 0, which has zero weight.
    """

    def __init__(self, max_order: int, bits: int) -> None:
        self._max_order = max_order
        self._shift = np.uint32(32 - bits)
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._letters = code_points * np.char.isalpha(code_points.view("U1"))

    def characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized code points and text offsets, padded so no n-gram spans two texts."""
        padding = " " * (self._max_order - 1)
        padded = [
            f" {padding}{text}" for text in to_python_values(pc.utf8_lower(texts))
        ]
        code_points = np.frombuffer(
            "".join([*padded, padding]).encode("utf-32-le"), "<u4"
        )
        return self._letters.take(code_points), lengths_to_offsets(
            [len(text) for text in padded]
        )

    def buckets(self, characters: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each segment's start offset and hash buckets, with one row per n-gram order."""
        position_count = len(characters) - self._max_order + 1
        for start in range(0, position_count, _STRETCH):
            width = min(_STRETCH, position_count - start)
            buckets = np.empty((self._max_order, width), np.intp)
            hashes = np.zeros(width, np.uint32)
            for order in range(self._max_order):
                next_chars = characters[start + order : start + order + width]
                hashes ^= hashes >> np.uint32(15)
                hashes += next_chars * np.uint32(2 * order * 0x10001 + 1)
                hashes *= _HASH_MULTIPLIER
                buckets[order] = hashes >> self._shift
            yield start, buckets


class LanguageModel(NamedTuple):
    """Naive Bayes parameters: sorted languages, log-priors and per-bucket log-probabilities."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bits: int


def _count_buckets(labelled_docs: DataFrame, max_order: int, bits: int) -> DataFrame:
    get_hasher = cache_per_worker(
        labelled_docs.sparkSession, CharNgramHasher, max_order, bits
    )

    def flush_counts(counts_by_language: dict[str, np.ndarray]) -> BatchIterator:
        while counts_by_language:
            language, counts = counts_by_language.popitem()
            nonzero_buckets = np.flatnonzero(counts[1:]) + 1
            labels = pa.repeat(language, len(nonzero_buckets))
            yield pa.record_batch(
                {
                    "lang": labels,
                    "bucket": nonzero_buckets,
                    "count": counts[nonzero_buckets],
                }
            )

    def count_partition(batches: BatchIterator) -> BatchIterator:
        counts_by_language = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in split_batches(batches, _BATCH_BYTES):
            for language in batch["lang"].unique():
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, buckets in get_hasher().buckets(
                    get_hasher().characters(language_texts)[0]
                ):
                    np.add.at(counts_by_language[language.as_py()], buckets.ravel(), 1)
                if len(counts_by_language) > _LANGUAGE_BLOCK_SIZE:
                    yield from flush_counts(counts_by_language)
        yield from flush_counts(counts_by_language)

    partial_counts = labelled_docs.mapInArrow(
        count_partition, "lang string, bucket long, count long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))


def train_language_model(
    docs: DataFrame, max_order: int = 4, bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Train on all documents that have a ``lang`` label and at least one letter.

    Raises ``ValueError`` if there are so many languages that the matrix would be too large to
    broadcast. Reduce ``bits`` to fit more languages.
    """
    labelled_docs = docs.select(F.col("lang").cast("string"), document_text()).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = MAX_MODEL_BYTES // (4 << bits)
    class_sizes = dict(
        labelled_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(class_sizes) > max_languages:
        raise ValueError(
            f"{bits} hash bits leave room for {max_languages} languages; there are more."
        )
    languages = list(class_sizes)
    bucket_counts = _count_buckets(labelled_docs, max_order, bits).toArrow()
    language_indices = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.full((1 << bits, len(languages)), smoothing)
    counts[bucket_counts["bucket"].to_numpy(), language_indices] += bucket_counts[
        "count"
    ].to_numpy()
    log_probabilities = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    log_probabilities[0] = 0
    doc_counts = np.array(list(class_sizes.values()), float)
    log_priors = np.log(doc_counts / doc_counts.sum())
    return LanguageModel(languages, log_priors, log_probabilities, max_order, bits)


class _LanguageClassifier:
    def __init__(self, *model_fields: object) -> None:
        self._model = LanguageModel(*model_fields)
        self._features = CharNgramHasher(self._model.max_order, self._model.bits)
        self._names = pa.array([*self._model.languages, UNDETERMINED])

    def _log_joint(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        log_joint = np.tile(self._model.log_priors, (len(offsets) - 1, 1))
        for start, buckets in self._features.buckets(characters):
            log_likelihoods = sum(
                self._model.log_probabilities.take(row, axis=0) for row in buckets
            )
            first_doc = np.searchsorted(offsets, start, "right") - 1
            end_doc = np.searchsorted(offsets, start + len(log_likelihoods))
            local_offsets = np.maximum(offsets[first_doc:end_doc] - start, 0)
            log_joint[first_doc:end_doc] += np.add.reduceat(
                log_likelihoods, local_offsets, dtype=np.float64
            )
        return log_joint

    def classify(self, texts: pa.Array) -> pa.Array:
        characters, offsets = self._features.characters(texts)
        label_indices = np.full(len(texts), len(self._model.languages))
        scores = np.zeros(len(texts))
        if self._model.languages:
            has_letters = np.maximum.reduceat(characters, offsets[:-1]) > 0
            log_joint = self._log_joint(characters, offsets)[has_letters]
            label_indices[has_letters] = log_joint.argmax(axis=1)
            scores[has_letters] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [self._names.take(label_indices), scores], ["lang_pred", "score"]
        )


def predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct of the most likely language of ``text``, ``lang_pred``, and its ``score``.

    ``score`` is the posterior probability, and ties are broken by language name. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    get_classifier = cache_per_worker(spark, _LanguageClassifier, *model)

    def classify(texts: pa.Array) -> pa.Array:
        slices = slices_by_bytes(texts, _BATCH_BYTES)
        return pa.concat_arrays(
            [get_classifier().classify(texts[batch_slice]) for batch_slice in slices]
        )

    return F.arrow_udf(classify, "lang_pred string, score double")(document_text())


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep documents classified as one of ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. A model with no languages cannot classify anything, so in that case
    every document that contains a letter is kept.
    """
    if not model.languages:
        return docs.filter(document_text().rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs, "prediction")
    is_allowed = F.col(prediction_col)["lang_pred"].isin(
        *(model.languages if languages is None else languages)
    )
    scored = docs.withColumn(prediction_col, predict_language(docs.sparkSession, model))
    return scored.filter(
        is_allowed & (F.col(prediction_col)["score"] >= min_score)
    ).drop(prediction_col)


def held_out() -> Column:
    """Return whether a document is in the 25% holdout split. Null ids are never held out."""
    return F.coalesce(F.crc32(document_id().cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on 75% of the corpus and predict the language of every document."""
    docs = read_corpus(spark, source_dir)
    prediction = predict_language(spark, train_language_model(docs.filter(~held_out())))
    scored = docs.select(
        document_id(), held_out().alias("held_out"), prediction.alias("best")
    )
    return scored.select("doc_id", "held_out", "best.lang_pred", "best.score")
