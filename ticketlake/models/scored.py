"""Shared result type for models."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's predictions and evaluation metrics. A metric is None when there is no data to compute it from."""

    predictions: DataFrame
    quality: dict[str, float | None]


def log_model_result(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> ModelResult:
    """Log a model's evaluation metrics and return them with the predictions."""
    log.info("%s: %s", model_name, metrics)
    return ModelResult(predictions, metrics)
