"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). In each epoch, every shard of the sample trains from the shared state, and the results are averaged.
A fifth of the sample is held out to calibrate the scores by temperature scaling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.arrays import lengths_to_offsets, run_starts
from ticketlake.llm.staging import Workspace, select_id_and_text
from ticketlake.llm.texts import ROW_BYTES, split_text_batches

UNDETERMINED = "und"

# The model is shipped to every task. These two limits bound its size regardless of corpus size.
FEATURE_BITS = 18
MAX_LANGUAGES = 256

MAX_NGRAM_LENGTH = 3

_NUM_FEATURES = 1 << FEATURE_BITS
# Limit the rows per batch so that a row index and a feature index fit together in 32 bits.
_SLICE_BYTES = ROW_BYTES << (31 - FEATURE_BITS)
_ROWS_PER_SHARD = 2_000
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class FtrlConfig:
    """Per-coordinate learning rates `alpha / (beta + sqrt(squared gradients))` and the elastic-net penalties."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, linear_term: np.ndarray, squared_grads: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss so far: exactly zero where `|linear_term| <= l1`."""
        thresholded = linear_term - np.clip(linear_term, -self.l1, self.l1)
        return -thresholded / (
            (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2
        )

    def step(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update `state` (linear terms and squared gradient sums, by feature and language) in place from one text."""
        linear_term, squared_grads = state[:, features]
        weights = self.weights(linear_term, squared_grads)
        errors = np.exp(_log_softmax(values @ weights))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        new_squared_grads = squared_grads + gradient**2
        state[0, features] = (
            linear_term
            + gradient
            - (np.sqrt(new_squared_grads) - np.sqrt(squared_grads))
            / self.alpha
            * weights
        )
        state[1, features] = new_squared_grads


@dataclass(frozen=True)
class LanguageModel:
    """`weights` has one row per language. `columns` maps each feature to its column, or to a zero column if unused."""

    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits by text and language, and a mask of the texts that contain a letter."""
        rows, features, values = _tf_idf(texts, self.idf)
        columns = self.columns[features]
        logits = np.zeros((len(texts), len(self.languages)))
        for language_index, weights in enumerate(self.weights):
            logits[:, language_index] = np.bincount(
                rows, values * weights[columns], len(texts)
            )
        return logits, np.bincount(rows, minlength=len(texts)) > 0


def has_letter() -> Column:
    """Return whether `text` contains at least one Unicode letter."""
    return F.col("text").rlike(r"\p{L}")


def train_language_model(
    labelled_df: DataFrame,
    max_texts_per_language: int = 4_000,
    optimiser: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, ignoring rows with a null language or no letters.

    The weights and temperature are fitted on at most `max_texts_per_language` distinct, untruncated texts per
    language, sampled by hash. If there are no usable rows, the model has no languages.
    """
    training_df = labelled_df.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    )
    training_df = training_df.filter(F.col("lang").isNotNull() & has_letter())
    text_counts = dict(
        training_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"The rows name more than {MAX_LANGUAGES} languages")
    if not text_counts:
        return LanguageModel(
            (),
            np.ones(_NUM_FEATURES, np.float32),
            np.zeros(_NUM_FEATURES, np.int32),
            np.zeros((0, 1)),
        )

    languages = tuple(sorted(text_counts))
    idf = _inverse_document_frequencies(training_df)
    with Workspace(labelled_df.sparkSession) as workspace:
        sample_df = workspace.store(
            _sample_training_data(
                training_df,
                [(lang, text_counts[lang]) for lang in languages],
                max_texts_per_language,
            )
        )
        weights = _fit_weights(
            sample_df.filter("NOT calibrates"), idf, len(languages), optimiser
        )
        is_active = weights.any(axis=1)
        compact_weights = np.vstack(
            [np.zeros(len(languages)), weights[is_active]]
        ).T.astype(np.float32, order="C")
        model = LanguageModel(
            languages,
            idf,
            (np.cumsum(is_active) * is_active).astype(np.int32),
            compact_weights,
        )
        return replace(
            model, temperature=_fit_temperature(sample_df.filter("calibrates"), model)
        )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, the most likely language of its full text (`lang_pred`) and that language's `score`.

    Null texts and texts with no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties are broken alphabetically. Null and duplicate IDs are passed through.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *model.languages])
        for batch in split_text_batches(batches, _SLICE_BYTES):
            logits, contains_letter = model.logits(batch["text"])
            probabilities = (
                np.exp(_log_softmax(logits / model.temperature))
                * contains_letter[:, None]
            )
            probabilities = np.column_stack([np.zeros(batch.num_rows), probabilities])
            predictions = {
                "lang_pred": labels.take(probabilities.argmax(axis=1)),
                "score": probabilities.max(axis=1),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **predictions})

    return select_id_and_text(documents).mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def _ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, n-gram hash, count) arrays by row, after lowercasing and collapsing non-letter runs to one space."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    rows = np.repeat(
        np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
        [len(text) for text in padded],
    )
    is_letter = np.strings.isalpha(code_points.view("U1"))
    keep_mask = is_letter | np.roll(is_letter, 1)
    starts = run_starts(rows)
    keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
    code_points = np.where(is_letter, code_points, ord(" "))[keep_mask]
    rows = rows[keep_mask]

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[shift:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
        start_rows = rows[: len(hashes)]
        keys.append(
            (start_rows | hashes >> (32 - FEATURE_BITS))[start_rows == rows[shift:]]
        )
    keys = np.sort(np.concatenate(keys))
    starts = run_starts(keys)
    distinct_keys = keys[starts].astype(np.int64)
    return (
        distinct_keys >> FEATURE_BITS,
        distinct_keys & (_NUM_FEATURES - 1),
        np.diff(starts, append=len(keys)),
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised TF-IDF vectors as (row, feature, value) arrays, using sublinear term frequencies."""
    rows, features, counts = _ngram_counts(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return rows, features, values / np.sqrt(np.bincount(rows, values**2))[rows]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _inverse_document_frequencies(df: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last feature holds the total document count.
        doc_counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in split_text_batches(batches, _SLICE_BYTES):
            doc_counts[:-1] += np.bincount(
                _ngram_counts(batch["text"])[1], minlength=_NUM_FEATURES
            )
            doc_counts[-1] += batch.num_rows
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}
        )

    partial_counts = df.select("text").mapInArrow(
        count_documents, "feature long, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_counts = np.zeros(_NUM_FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _sample_training_data(
    df: DataFrame, text_counts: list[tuple[str, int]], limit: int
) -> DataFrame:
    """Return a stratified sample with `text`, `label` and a `calibrates` holdout flag, filtering before the shuffle."""
    label = (
        F.array_position(F.lit([lang for lang, _ in text_counts]), F.col("lang")) - 1
    )
    sample_key = F.xxhash64("text") / 2.0**64 + 0.5
    fractions = F.lit([limit / max(count, 1) for _, count in text_counts])
    candidates_df = df.select(
        "text", label.alias("label"), sample_key.alias("draw")
    ).filter(F.col("draw") <= fractions[F.col("label")])
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "text")
    )
    sample_df = (
        candidates_df.distinct()
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
    )
    return sample_df.select(
        "text",
        "label",
        (F.col("place") % _CALIBRATION_INTERVAL == 0).alias("calibrates"),
    )


def _fit_weights(
    sample_df: DataFrame, idf: np.ndarray, language_count: int, optimiser: FtrlConfig
) -> np.ndarray:
    """Fit and return the weight matrix, indexed by feature and language."""
    n_shards = max(1, math.ceil(sample_df.count() / _ROWS_PER_SHARD))
    state = np.zeros((2, _NUM_FEATURES, language_count), np.float32)
    for epoch in range(optimiser.epochs):
        shuffled_df = sample_df.withColumn(
            "draw", F.xxhash64("text", "label", F.lit(epoch))
        )
        shuffled_df = shuffled_df.withColumn(
            "shard", F.pmod("draw", F.lit(n_shards))
        ).repartition(4 * n_shards, "shard")
        deltas = _run_epoch(shuffled_df, state, idf, optimiser)
        state.ravel()[deltas["place"].to_numpy()] += (
            deltas["change"].to_numpy() / n_shards
        )
    return optimiser.weights(*state)


def _run_epoch(
    sample_df: DataFrame, state: np.ndarray, idf: np.ndarray, optimiser: FtrlConfig
) -> pa.Table:
    """Run one epoch and return the delta (`change`) at each flattened state index (`place`), summed over shards."""
    shape = state.shape
    nonzero_indices = np.flatnonzero(state)
    nonzero_values = state.ravel()[nonzero_indices]

    def train_shard(shard: pa.Table) -> pa.Table:
        local_state = np.zeros(shape, np.float32)
        local_state.ravel()[nonzero_indices] = nonzero_values
        for batch in split_text_batches(
            shard.sort_by("draw").to_batches(), _SLICE_BYTES
        ):
            rows, features, values = _tf_idf(batch["text"], idf)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=batch.num_rows))
            for start, end, label in zip(
                offsets, offsets[1:], batch["label"].to_pylist()
            ):
                optimiser.step(
                    local_state, features[start:end], values[start:end], label
                )
        local_state.ravel()[nonzero_indices] -= nonzero_values
        return pa.table(
            {
                "place": np.flatnonzero(local_state),
                "change": local_state[local_state != 0],
            }
        )

    deltas = sample_df.groupBy("shard").applyInArrow(
        train_shard, "place long, change float"
    )
    return deltas.groupBy("place").agg(F.sum("change").alias("change")).toArrow()


def _fit_temperature(holdout_df: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises log loss, or 1 if there are no holdout rows or fewer than two languages.

    As in Platt scaling, labels are smoothed by one pseudo-count, so that a perfectly classified sample does not drive
    the temperature towards zero.
    """
    count = holdout_df.count()
    if count == 0 or len(model.languages) < 2:
        return 1.0
    label_smoothing = 1 / (count + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            logits, _ = model.logits(batch["text"])
            targets = np.full(
                logits.shape, label_smoothing / (len(model.languages) - 1)
            )
            targets[np.arange(batch.num_rows), batch["label"].to_numpy()] = (
                1 - label_smoothing
            )
            loss = [
                -(targets * _log_softmax(logits / temperature)).sum()
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    totals = (
        holdout_df.mapInArrow(compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return min(totals.collect(), key=lambda row: (row[1], row[0]))[0]
