"""Apply NumPy functions to DataFrame partitions in size-bounded batches."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowferry.llm.arrays import run_starts
from rowferry.llm.text import Texts

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

BATCH_BYTES = 1 << 20
_NUM_LANES = 32

Batches = Iterable[pa.RecordBatch]


def map_partitions(
    df: DataFrame,
    work: Callable[[Batches], Iterable[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `work` to each partition's batches. It must yield lists of columns in schema order."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(columns), schema=arrow_schema)
            for columns in work(batches)
        )

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    groups: GroupedData, work: Callable[[pa.Table], Sequence], schema: str
) -> DataFrame:
    """Apply `work`, which returns columns, to each group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return groups.applyInArrow(
        lambda group: pa.table(list(work(group)), schema=arrow_schema), schema
    )


def rows_to_columns(rows: Sequence[Sequence], n_columns: int) -> list[Sequence]:
    """Transpose rows into columns, returning `n_columns` empty columns if there are no rows."""
    return list(zip(*rows, strict=True)) or [()] * n_columns


def text_batches(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to `max_bytes` of `text`, plus at most one more text."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [*run_starts(cumulative_bytes // max_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    using: Sequence[str] = (),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace `text` and the `using` columns with the columns returned by `func(texts, *using)`."""
    passthrough_fields = [
        field for field in df.schema if field.name not in ("text", *using)
    ]

    def work(batches: Batches) -> Iterator[list]:
        for batch in text_batches(batches, batch_bytes):
            new_columns = func(Texts(batch["text"]), *(batch[name] for name in using))
            yield [*(batch[field.name] for field in passthrough_fields), *new_columns]

    return map_partitions(
        df, work, StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    )


def sum_over_texts(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Aggregate all batches into a fixed-shape array, updated in place by `accumulate(acc, batch)`.

    Each task computes a partial array and Spark sums them, so the driver collects only one array.
    """
    size = math.prod(shape)
    n_chunks = size // _NUM_LANES + 1

    def work(batches: Batches) -> Iterator[list]:
        acc = np.zeros(n_chunks * _NUM_LANES)
        for batch in text_batches(batches, batch_bytes):
            accumulate(acc[:size].reshape(shape), batch)
        offsets = np.arange(n_chunks + 1, dtype=np.int32) * _NUM_LANES
        yield [np.arange(n_chunks), pa.ListArray.from_arrays(offsets, acc)]

    sum_exprs = ", ".join(f"sum(cells[{lane}])" for lane in range(_NUM_LANES))
    partial_sums = map_partitions(df, work, "slab long, cells array<double>")
    sums = (
        partial_sums.groupBy("slab")
        .agg(expr(f"array({sum_exprs})").alias("cells"))
        .toArrow()
    )
    total = np.zeros((n_chunks, _NUM_LANES))
    total[sums["slab"].to_numpy()] = (
        pc.list_flatten(sums["cells"]).to_numpy().reshape(-1, _NUM_LANES)
    )
    return total.ravel()[:size].reshape(shape)
