"""Distributed randomised SVD of a sparse TF-IDF matrix of corpus passages.

The matrix is never materialised. Each pass rebuilds its rows in batches from a compact table of
term IDs, and Spark sums the tasks' small dense products (Halko, Martinsson and Tropp, 2011).
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowferry.llm.arrays import ragged_indices, run_starts
from rowferry.llm.tasks import sum_over_texts

# About 2,000 passages per batch, so their latent vectors fit in the CPU cache.
BATCH_BYTES = 1 << 16

_OVERSAMPLING = 8


class Passages:
    """A sparse matrix whose rows are sliding windows of `width` terms with 50% overlap.

    A row stores one weight per distinct term in its passage. Term 0 represents out-of-vocabulary
    words, which contribute to `norms` but have no column. Row i belongs to sequence `owner[i]` and
    starts at term offset `start[i]` within it.
    """

    def __init__(
        self, terms: np.ndarray, bounds: np.ndarray, width: int, weights: np.ndarray
    ):
        stride, lengths = width // 2, np.diff(bounds)
        seq_idx, window_idx = ragged_indices(
            np.maximum(1 - (width - lengths) // stride, lengths > 0)
        )
        start = np.clip(window_idx * stride, 0, np.maximum(lengths[seq_idx] - width, 0))
        padded = np.concatenate([terms, np.zeros(width, terms.dtype)]).astype(np.int32)
        rows = np.lib.stride_tricks.sliding_window_view(padded, width)[
            bounds[seq_idx] + start
        ]
        in_bounds = np.arange(width) < lengths[seq_idx, None]
        oov_counts = np.count_nonzero(in_bounds & (rows == 0), axis=1)

        rows *= in_bounds & (weights > 0).take(rows)
        rows.sort(axis=1)
        rows[:, :-1] *= rows[:, :-1] != rows[:, 1:]
        rows.sort(axis=1)
        row_nnz = np.count_nonzero(rows, axis=1)
        # Sort rows by descending non-zero count so the rows with an n-th term are contiguous.
        sort_idx = np.argsort(-row_nnz, kind="stable")
        rows, layer_sizes = rows[sort_idx, ::-1], np.searchsorted(
            -row_nnz[sort_idx], -np.arange(width)
        )
        self._layers = [
            rows[:count, layer_idx]
            for layer_idx, count in enumerate(layer_sizes)
            if count
        ]
        self._weights = weights
        self.owner = seq_idx[sort_idx]
        self.start = start[sort_idx]
        self.norms = np.sqrt(
            self.sums(weights**2) + oov_counts[sort_idx] * weights[0] ** 2
        )
        self.norms = np.maximum(self.norms, 1e-9).astype(np.float32)

    def __len__(self) -> int:
        return len(self.owner)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term ID of every non-zero entry."""
        _, row_idx = ragged_indices(
            np.array([len(layer) for layer in self._layers], np.int64)
        )
        return row_idx, np.concatenate([np.empty(0, np.int32), *self._layers])

    def sums(self, term_values: np.ndarray) -> np.ndarray:
        """Sum `term_values` (scalars or vectors) over the terms in each row."""
        sums = np.zeros((len(self), *term_values.shape[1:]), np.float32)
        for layer in self._layers:
            sums[: len(layer)] += term_values.take(layer, axis=0)
        return sums

    def add_transposed(self, total: np.ndarray, row_vectors: np.ndarray) -> None:
        """Add the product of the transposed matrix and `row_vectors` to `total` in place."""
        row_idx, term_ids = self.entries()
        term_ids, row_idx = np.divmod(
            np.sort(term_ids.astype(np.int64) << 32 | row_idx), 1 << 32
        )
        term_starts = run_starts(term_ids)
        term_nnz = np.diff(term_starts, append=len(term_ids))
        # Sum by layer as in `sums`: most frequent terms first, so their n-th rows are contiguous.
        sort_idx = np.argsort(-term_nnz)
        layer_sizes = np.searchsorted(
            -term_nnz[sort_idx], -np.arange(term_nnz.max(initial=0))
        )
        term_starts, sums = term_starts[sort_idx], np.zeros(
            (len(term_starts), row_vectors.shape[1]), np.float32
        )
        for layer_idx, count in enumerate(layer_sizes.tolist()):
            sums[:count] += row_vectors.take(
                row_idx[layer_idx:].take(term_starts[:count]), axis=0
            )
        sums *= self._weights[term_ids[term_starts], None]
        total[term_ids[term_starts]] += sums


def compute_latent_basis(
    corpus: DataFrame,
    build_passages: Callable[[pa.RecordBatch], Passages],
    corpus_weight: float,
    queries: Passages,
    weights: np.ndarray,
    rank: int,
    power_iterations: int = 0,
) -> np.ndarray:
    """Return the top right singular vectors of the L2-normalised passages, as columns.

    The matrix stacks `queries` and all corpus passages. `corpus_weight` scales the corpus's
    contribution to the Gram matrix. Takes two passes over the corpus, plus one per power iteration.
    """

    def aggregate_passages(
        accumulate: Callable[[np.ndarray, Passages], None], shape: tuple[int, int]
    ) -> np.ndarray:
        def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            accumulate(total, build_passages(batch))

        total = corpus_weight * sum_over_texts(
            corpus, accumulate_batch, shape, BATCH_BYTES
        )
        accumulate(total, queries)
        return total

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        term_vectors = (weights[:, None] * basis).astype(np.float32)

        def accumulate(total: np.ndarray, passages: Passages) -> None:
            passages.add_transposed(
                total, passages.sums(term_vectors) / passages.norms[:, None] ** 2
            )

        return aggregate_passages(accumulate, basis.shape)

    def project_gram(basis: np.ndarray) -> np.ndarray:
        term_vectors = (weights[:, None] * basis).astype(np.float32)

        def accumulate(total: np.ndarray, passages: Passages) -> None:
            latent = passages.sums(term_vectors) / passages.norms[:, None]
            total += latent.T @ latent

        return aggregate_passages(accumulate, (basis.shape[1],) * 2)

    basis = np.random.default_rng(0).standard_normal(
        (len(weights), rank + _OVERSAMPLING)
    )
    for _ in range(1 + power_iterations):
        basis = np.ascontiguousarray(np.linalg.qr(multiply_by_gram(basis)).Q)
    eigenvectors_asc = np.linalg.eigh(project_gram(basis)).eigenvectors
    return basis @ eigenvectors_asc[:, ::-1][:, :rank]
