"""Iterative aggregation over a feature matrix for model training.

Rows are cached on the executors as NumPy blocks of bounded size. Each pass maps every block to a
few fixed-size arrays of partial sums, which Spark combines with a tree reduction. This is the only
module that uses an RDD: boosting takes hundreds of passes, and planning a query for each would
double their cost.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle

from patronscope.functions.expressions import quote
from patronscope.models.matrix import LABEL, FeatureMatrix, cast_to_double_sql
from patronscope.operators.folds import FOLD
from patronscope.workspace import get_checkpoint_dir

# Named arrays whose last axis indexes the block's rows. All models in a pass share each block.
Block = dict[str, np.ndarray]
# Aggregation arguments for a pass, keyed by model ID.
Requests = Mapping[int, tuple]
Sums = list[np.ndarray]

_BLOCK_BYTES = 8 << 20
_TREE_FAN_IN = 32
_UPDATES_PER_CHECKPOINT = 8
_GC_FREEZE_THRESHOLD = 10_000


def pickle_module_by_value(module_name: str) -> None:
    """Serialize the module's functions with each task, so executors need not install it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


pickle_module_by_value(__name__)


def filter_folds(folds: Collection[int] | None, block: Block) -> Block:
    """Return the block's rows in ``folds``, or all rows if ``folds`` is ``None``."""
    if folds is None:
        return block
    fold_mask = np.isin(block["fold"], list(folds))
    return {name: values.compress(fold_mask, axis=-1) for name, values in block.items()}


@dataclass(frozen=True)
class BlockAggregator:
    """An aggregation that sums ``of_block(*request, block)``, with one ``unpack`` call per block.

    If ``conclude`` is set, the sums stay on the executors. One task per model receives the sums
    from the last ``n_passes(*request)`` passes, oldest first, and returns
    ``conclude(*request, sums)``. This lookback may grow by at most one per pass.
    """

    of_block: Callable[..., Sums]
    unpack: Callable[[Block], Block] = dict
    conclude: Callable[..., list] | None = None
    n_passes: Callable[..., int] | None = None


class Blocks:
    """Context manager that caches a feature matrix as blocks and unpersists them on exit.

    ``prepare`` is called on each batch with ``features`` (n_features, n_rows), ``label``, ``fold``
    and the key's ``hash``. Its outputs are concatenated into blocks of a few megabytes, and
    ``pack`` converts each block to its cached format. Input partitioning is preserved, and Spark
    recomputes lost partitions from the matrix.
    """

    def __init__(
        self,
        matrix: FeatureMatrix,
        prepare: Callable[[Block], Block],
        pack: Callable[[Block], Block] = dict,
    ):
        df = matrix.rows
        examples_df = df.selectExpr(
            f"CAST({LABEL} AS DOUBLE)",
            FOLD if FOLD in df.columns else "0",
            f"xxhash64(CAST({quote(matrix.key)} AS STRING))",
            *cast_to_double_sql(df, matrix.names),
        )
        renamed_df = examples_df.toDF(
            *(f"c{index}" for index in range(len(examples_df.columns)))
        )
        self._cached = (
            renamed_df.mapInArrow(partial(_pack_blocks, prepare, pack), "block binary")
            .rdd.map(lambda row: pickle.loads(row.block))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._spark = df.sparkSession
        self._updates = 0
        self._superseded = []
        self._n_passes, self._shuffled = 0, []

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info) -> None:
        self._keep_shuffles(0)
        self._superseded.append(self._cached)
        self._release()

    def add_up(
        self, aggregator: BlockAggregator, requests: Requests
    ) -> dict[int, list]:
        """Run one pass over all blocks and return each model's sums or finalized result."""
        code = _pickle_cached(aggregator.unpack), _pickle_cached(aggregator.of_block)
        partial_sums = self._cached.mapPartitions(
            partial(_aggregate_blocks, code, requests)
        )
        if aggregator.conclude:
            sums = self._conclude(aggregator, requests, partial_sums)
        else:
            depth = math.ceil(
                math.log(self._cached.getNumPartitions() or 1, _TREE_FAN_IN)
            )
            sums = (
                partial_sums.treeReduce(_merge_sums, depth)
                if depth > 1
                else partial_sums.fold({}, _merge_sums)
            )
        self._release()
        if not sums:
            raise ValueError("cannot fit a model without rows")
        return sums

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily apply ``transform`` to every block during the next pass.

        Periodic checkpoints truncate the lineage.
        """
        self._superseded.append(self._cached)
        self._cached = self._cached.map(transform).persist(StorageLevel.MEMORY_AND_DISK)
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            get_checkpoint_dir(self._spark)
            self._cached.checkpoint()
        self._updates += 1

    def _conclude(
        self, aggregator: BlockAggregator, requests: Requests, partial_sums: RDD
    ) -> dict[int, list]:
        """Shuffle the sums by model and finalize them, reusing earlier passes' shuffle output."""
        lookbacks = {
            model_id: aggregator.n_passes(*request)
            for model_id, request in requests.items()
        }
        self._keep_shuffles(max(lookbacks.values()) - 1)
        pass_id = self._n_passes
        n_partitions = max(requests) + 1
        self._n_passes += 1
        keyed = partial_sums.flatMap(
            lambda sums: [(model_id, {pass_id: sums[model_id]}) for model_id in sums]
        )
        self._shuffled.append(keyed.partitionBy(n_partitions))
        # A union of co-partitioned RDDs keeps its partitioner, so this does not shuffle again.
        recent_sums = reduce(RDD.union, self._shuffled).partitionBy(n_partitions)
        passes = {
            model_id: range(pass_id + 1 - lookback, pass_id + 1)
            for model_id, lookback in lookbacks.items()
        }
        finalize = partial(
            _finalize_aggregates, _pickle_cached(aggregator.conclude), requests, passes
        )
        return dict(recent_sums.mapPartitions(finalize).collect())

    def _keep_shuffles(self, n_latest: int) -> None:
        while len(self._shuffled) > n_latest:
            self._shuffled.pop(0).cleanShuffleDependencies()

    def _release(self) -> None:
        while self._superseded:
            self._superseded.pop().unpersist()


def _pack_blocks(
    prepare: Callable[[Block], Block],
    pack: Callable[[Block], Block],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunks in _group_into_blocks(
        map(prepare, map(_to_arrays, _split_batches(batches)))
    ):
        block = {
            name: np.concatenate([chunk[name] for chunk in chunks], -1)
            for name in chunks[0]
        }
        yield pa.record_batch({"block": [pickle.dumps(pack(block))]})


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_rows = max(1, _BLOCK_BYTES // (np.dtype(float).itemsize * batch.num_columns))
        yield from (
            batch.slice(offset, n_rows) for offset in range(0, len(batch), n_rows)
        )


def _to_arrays(batch: pa.RecordBatch) -> Block:
    """Copy a batch to NumPy arrays, since a column view would keep the whole batch in memory."""
    columns = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
    label, fold, key_hash, *features = columns
    views = {"features": features, "label": label, "fold": fold, "hash": key_hash}
    block = {name: np.array(values) for name, values in views.items()}
    if not np.isfinite(block["features"]).all():
        raise ValueError("features must be present and finite")
    if not np.isin(label, (0, 1)).all():
        raise ValueError("labels must be 0 or 1")
    return block


def _group_into_blocks(chunks: Iterator[Block]) -> Iterator[list[Block]]:
    buffer, buffer_bytes = [], 0
    for chunk in chunks:
        chunk_bytes = sum(values.nbytes for values in chunk.values())
        if buffer and buffer_bytes + chunk_bytes > _BLOCK_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
        buffer.append(chunk)
        buffer_bytes += chunk_bytes
    if buffer:
        yield buffer


@lru_cache
def _pickle_cached(function: Callable) -> bytes:
    """Pickle a function and cache the result, since pickling is slow and every pass reuses it."""
    return cloudpickle.dumps(function)


def _aggregate_blocks(
    code: tuple[bytes, bytes], requests: Requests, blocks: Iterator[Block]
) -> Iterator[dict[int, Sums]]:
    _maybe_freeze_gc()
    unpack, aggregate = map(pickle.loads, code)
    blocks = map(unpack, blocks)
    block_sums = (
        {model_id: aggregate(*requests[model_id], block) for model_id in requests}
        for block in blocks
    )
    yield reduce(_merge_sums, block_sums, {})


def _finalize_aggregates(
    code: bytes,
    requests: Requests,
    passes: Mapping[int, range],
    keyed: Iterator[tuple[int, dict[int, Sums]]],
) -> Iterator[tuple[int, list]]:
    _maybe_freeze_gc()
    finalize, totals = pickle.loads(code), {}
    for model_id, sums_by_pass in keyed:
        # Earlier passes may include sums for models that have since finished training.
        if model_id in requests:
            totals[model_id] = _merge_sums(totals.get(model_id, {}), sums_by_pass)
    for model_id, sums_by_pass in totals.items():
        yield model_id, finalize(
            *requests[model_id], [sums_by_pass[pass_id] for pass_id in passes[model_id]]
        )


def _maybe_freeze_gc() -> None:
    # Workers run garbage collection after every task, and scanning the imported modules
    # takes longer than a short pass.
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()


def _merge_sums(left: dict[int, Sums], right: dict[int, Sums]) -> dict[int, Sums]:
    merged = {key: [*map(np.add, left[key], right[key])] for key in left.keys() & right}
    return left | right | merged
