"""Batch feature extraction with a caller's encoder over padded id sequences.

`extract_features` wraps any model factory with MLlib's `predict_batch_udf`: the factory runs once per Python
worker, and rows reach it in Arrow batches as (batch, length) id and mask arrays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, FloatType


def extract_features(input_ids: Column, attention_mask: Column, make_predict_fn: Callable, length: int,
                     batch_size: int = 256) -> Column:
    """A column of float arrays: the encoder's output for every row."""
    from pyspark.ml.functions import predict_batch_udf

    udf = predict_batch_udf(make_predict_fn, return_type=ArrayType(FloatType()), batch_size=batch_size,
                            input_tensor_shapes=[[length], [length]])
    return udf(input_ids, attention_mask)
