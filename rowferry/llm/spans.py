"""Merge overlapping spans and remove them from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct

from rowferry.llm.arrays import lengths_to_offsets, flatten, to_list_array
from rowferry.llm.tasks import Batches, map_partitions
from rowferry.llm.text import Texts


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans into `starts` and `ends` arrays, grouped by `keys`.

    Each input span has an inclusive `start` and an exclusive `end`.
    """
    endpoints = (col(name).cast("int") for name in ("start", "end"))
    sorted_spans = (
        spans.select(*keys, *endpoints)
        .groupBy(*keys)
        .agg(sort_array(collect_set(struct("start", "end"))).alias("spans"))
        .select(
            *keys, col("spans.start").alias("starts"), col("spans.end").alias("ends")
        )
    )
    return map_partitions(sorted_spans, _merge_span_batches, sorted_spans.schema)


def remove_spans(
    texts: Texts, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges of `texts.data` removed.

    Ranges must be sorted and disjoint, and each must lie within the text given by `text_idx`.
    """
    split_points = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points)
    )
    offsets = texts.bounds - lengths_to_offsets(
        np.bincount(text_idx, ends - starts, len(texts))
    )
    buffers = map(pa.py_buffer, (offsets, texts.data[keep_mask]))
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, *buffers])


def _merge_span_batches(batches: Batches):
    for batch in batches:
        (starts, row_idx), (ends, _) = flatten(batch["starts"]), flatten(batch["ends"])
        row_offsets = row_idx << 32
        running_max_end = np.maximum.accumulate(ends + row_offsets)
        is_run_start = np.append(
            True, (starts + row_offsets)[1:] > running_max_end[:-1]
        )
        merged = (
            starts[is_run_start],
            (running_max_end - row_offsets)[np.roll(is_run_start, -1)],
        )
        yield [
            *batch.columns[:-2],
            *(
                to_list_array(endpoints, row_idx[is_run_start], len(batch))
                for endpoints in merged
            ),
        ]
