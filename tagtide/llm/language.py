"""Language identification: predict the language whose character model has the lowest cross-entropy.

Models are fitted on a size-bounded sample. A fifth of it is held out to calibrate the prediction confidence
and the cross-entropy threshold above which a text is rejected as matching no known language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.llm.arrays import (
    to_binary_array,
    limit_batch_bytes,
    flatten_bytes,
    slice_texts_by_bytes,
)
from tagtide.llm.characters import CharacterModel, NormalizedTexts
from tagtide.llm.columns import document_id, row_struct, sanitized_text
from tagtide.llm.workers import Batches, map_batches, prepare_workers
from tagtide.sources.scratch import materialize

UNDETERMINED = "und"
SAMPLE_BYTES = 32 * 1024 * 1024
MAX_LANGUAGES = 1000

_CALIBRATION_INTERVAL = 5
# Each text counts as at least this many bytes of the sample budget, which also bounds the row count.
_MIN_TEXT_BYTES = 128
# Standard errors by which a text's cross-entropy may exceed the threshold. Avoids over-rejecting short texts.
_STANDARD_ERRORS = 3
# Tolerated fraction of foreign-language content in a text. Above one half so that bilingual texts are kept.
_FOREIGN_SHARE = 0.7
_NORMAL_MAD = 0.6745

_PREDICTION_ARROW_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "cross_entropy": pa.float64(),
        "rejected": pa.bool_(),
    }
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


@dataclass(frozen=True)
class _Classifier:
    """Model state broadcast to executors. A text of length n is rejected above ``limits + allowances / sqrt(n)``."""

    languages: list[str]
    models: list[CharacterModel]
    order: int
    limits: np.ndarray
    allowances: np.ndarray
    sharpness: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        normalized = NormalizedTexts(texts, self.order)
        no_letter = ~normalized.has_letter
        if not self.models:
            fields = [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
                no_letter,
            ]
            return pa.StructArray.from_arrays(
                fields, fields=list(_PREDICTION_ARROW_TYPE)
            )
        entropies = normalized.cross_entropies(self.models)
        sqrt_len = np.sqrt(np.maximum(normalized.lengths, 1))
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        confidence = 1 / np.exp(
            self.sharpness * sqrt_len[:, None] * (min_entropy[:, None] - entropies)
        ).sum(axis=1)
        excess_bits = np.maximum(
            min_entropy - self.limits[best_idx] - self.allowances[best_idx] / sqrt_len,
            0,
        )
        fields = [
            pa.array([*self.languages, UNDETERMINED]).take(
                np.where(no_letter, len(self.languages), best_idx)
            ),
            np.where(no_letter, 0, confidence * 2**-excess_bits),
            pa.array(min_entropy, mask=no_letter),
            no_letter | (excess_bits > 0),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_PREDICTION_ARROW_TYPE))


def _stratified_sample(docs: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts in hash order, giving each language an equal byte budget."""
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), sanitized_text().alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_TEXT_BYTES))
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.sum(size), F.min(sample_key))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it can't be a language label"
        )
    bytes_per_lang = sample_bytes / max(len(lang_stats), 1)
    sampling_rates = F.map_from_arrays(
        F.lit([lang for lang, _, _ in lang_stats]).cast("array<string>"),
        F.lit(
            [
                max(2 * bytes_per_lang / total, min_key)
                for _, total, min_key in lang_stats
            ]
        ).cast("array<double>"),
    )
    window = Window.partitionBy("lang").orderBy(sample_key, "text")
    candidates = labelled.filter(sample_key <= sampling_rates[F.col("lang")]).distinct()
    candidates = candidates.withColumns(
        {"before": F.sum(size).over(window) - size, "turn": F.row_number().over(window)}
    )
    is_holdout = (F.col("turn") % _CALIBRATION_INTERVAL == 0).alias("calibrates")
    sample = candidates.filter(F.col("before") < bytes_per_lang).select(
        "lang", "text", is_holdout
    )
    return materialize(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def _fit_language_models(texts: DataFrame, order: int) -> dict[str, CharacterModel]:
    """Fit one model per language. The sample size bounds the number of n-grams collected to the driver."""

    def count_ngrams(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            for lang in batch["lang"].unique():
                for ngrams, counts in NormalizedTexts(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ).counts():
                    packed = to_binary_array(
                        ngrams.ravel().view(np.uint8),
                        np.arange(len(ngrams) + 1) * 4 * order,
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": packed,
                            "count": counts,
                        }
                    )

    counts = map_batches(texts, count_ngrams, "lang string, gram binary, count long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")).toArrow()
    models = {}
    for lang in sorted(counts["lang"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("lang") == lang)
        ngrams = (
            flatten_bytes(lang_counts["gram"].combine_chunks())[0]
            .view(np.uint32)
            .reshape(-1, order)
        )
        models[lang] = CharacterModel.estimate(ngrams, lang_counts["count"].to_numpy())
    return models


def _score_calibration_texts(
    texts: DataFrame, models: dict[str, CharacterModel], order: int
) -> list[np.ndarray]:
    """Return each text's label index, length, and cross-entropy under the true and the best other language model."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(list(models.values()))
    languages = pa.array(list(models), pa.string())

    def score_batches(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            normalized = NormalizedTexts(batch["text"], order)
            labels = pc.index_in(batch["lang"], languages).to_numpy()
            entropies = normalized.cross_entropies(broadcast_models.value)
            label_mask = labels[:, None] == np.arange(len(languages))
            other_ce = np.where(label_mask, np.inf, entropies).min(axis=1)
            yield pa.record_batch(
                [labels, normalized.lengths, entropies[label_mask], other_ce],
                ["label", "n", "own", "rival"],
            )

    known_lang_df = texts.filter(F.col("lang").isin(*models))
    scores = map_batches(
        known_lang_df, score_batches, "label int, n long, own double, rival double"
    ).toArrow()
    broadcast_models.destroy()
    return [column.to_numpy() for column in scores.columns]


def _limit(
    lengths: np.ndarray, true_ce: np.ndarray, other_ce: np.ndarray, reject_rate: float
) -> tuple[float, float]:
    """Compute one language's cross-entropy rejection threshold and its tolerance for short texts.

    The threshold rejects at most ``reject_rate`` of the language's correctly classified texts. Their cross-entropy
    under the best other model is a proxy for foreign text, and the threshold also accepts partly foreign texts.
    """
    is_correct = true_ce < other_ce
    if np.count_nonzero(is_correct) < 2:
        return np.inf, 0
    lengths = lengths[is_correct]
    true_ce = true_ce[is_correct]
    other_ce = other_ce[is_correct]
    median_ce = np.median(true_ce)
    foreign_ce = np.median(other_ce)
    robust_std = np.median(np.abs(true_ce - median_ce) * np.sqrt(lengths)) / _NORMAL_MAD
    # With only one language there is no other model to compare with; assume foreign text has twice the cross-entropy.
    mixed_ce = median_ce + _FOREIGN_SHARE * (
        foreign_ce - median_ce if np.isfinite(foreign_ce) else median_ce
    )
    return (
        max(np.quantile(true_ce, 1 - reject_rate, method="higher"), mixed_ce),
        _STANDARD_ERRORS * robust_std,
    )


def _fit_platt_scale(
    lengths: np.ndarray, true_ce: np.ndarray, other_ce: np.ndarray
) -> float:
    """Fit the scale that converts cross-entropy margins to log odds, using Platt's smoothed likelihood."""
    margins = np.sort(((other_ce - true_ce) * np.sqrt(lengths))[np.isfinite(other_ce)])
    label_smoothing = 1 / (len(margins) + 2)

    def loss(scale: float) -> float:
        return np.sum(
            np.logaddexp(0, -scale * margins) + label_smoothing * scale * margins
        )

    return float(min(np.geomspace(0.01, 10, 61), key=loss)) if len(margins) else 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted and calibrated language classifier that can be reused across DataFrames."""

    classifier: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        sample_bytes: int = SAMPLE_BYTES,
        false_reject_rate: float = 0.001,
    ) -> "LanguageIdentifier":
        """Fit on the ``text`` and ``lang`` of documents that contain a letter and have a language label.

        ``sample_bytes`` caps the training data, and hence the model size, but may be exceeded by one text per
        language. A language with fewer than ten distinct texts can't be calibrated and rejects nothing.
        """
        prepare_workers(docs.sparkSession)
        sample = _stratified_sample(docs, sample_bytes)
        models = _fit_language_models(sample.filter(~F.col("calibrates")), order)
        labels, *scores = _score_calibration_texts(
            sample.filter("calibrates"), models, order
        )
        by_language = (
            [values[labels == label] for values in scores]
            for label in range(len(models))
        )
        thresholds, tolerances = np.reshape(
            [_limit(*group, false_reject_rate) for group in by_language], (-1, 2)
        ).T
        classifier = _Classifier(
            list(models),
            list(models.values()),
            order,
            thresholds,
            tolerances,
            _fit_platt_scale(*scores),
        )
        return cls(docs.sparkSession.sparkContext.broadcast(classifier))

    def _prediction(self) -> Column:
        classifier = self.classifier

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            chunks = [
                classifier.value.predict(texts[rows])
                for rows in slice_texts_by_bytes(texts)
            ]
            return pa.chunked_array(chunks, _PREDICTION_ARROW_TYPE).combine_chunks()

        # Mark the UDF nondeterministic so the optimizer doesn't duplicate the call in a filter on the prediction.
        return predict.asNondeterministic()(sanitized_text()).alias("prediction")

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` per ``doc_id``, using only the text.

        ``lang_pred`` is the closest language even for a rejected text, with ties broken by name. ``score`` is
        the calibrated probability that it is correct, halved for every bit above the rejection threshold. A text
        that is null or has no letters is labelled ``und``, scores 0 and is rejected. If no language was fitted,
        all texts are labelled ``und``, but only null texts and those without letters are rejected.
        """
        return docs.select(document_id(), self._prediction()).select(
            "doc_id", "prediction.*"
        )

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Filter out rejected documents and fill null ``lang`` values with the predicted language."""
        accepted_df = docs.select(row_struct(docs), self._prediction()).filter(
            ~F.col("prediction.rejected")
        )
        labelled_row = F.col("row").withField(
            "lang", F.coalesce("row.lang", "prediction.lang_pred")
        )
        return accepted_df.select(labelled_row.alias("row")).select("row.*")
