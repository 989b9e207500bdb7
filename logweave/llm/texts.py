"""Helpers that run numpy code over texts in Arrow batches, and fit small models on bounded samples."""

from __future__ import annotations

import ctypes
import gc
import uuid
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logweave.session import broadcast_limit

ROWS_AT_ONCE = 512
TEXT_AT_ONCE = 1 << 18  # bytes

_STATE: dict[object, object] = {}


def worker_state[T](key: object, make: Callable[[], T]) -> T:
    """What `make` returned for `key`, kept in this worker process so that its tasks share it."""
    if key not in _STATE:
        _STATE[key] = make()
    return _STATE[key]


def let_go(job: str) -> None:
    """Give back what the worker kept for any other job: workers live on, and their memory would add up."""
    if _STATE.get("job") != job:
        _STATE.clear()
        _STATE["job"] = job
        gc.collect()
        return_memory()


def return_memory() -> None:
    """Hand freed memory back to the system at the end of a task: an idle worker would keep it from others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # not every C library has it
        trim(0)


def parts_of(batch: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
    """`batch`, whose last column is a text, in parts that take a bounded amount of memory however long the texts are.

    A part has up to ROWS_AT_ONCE rows and TEXT_AT_ONCE bytes of text; a longer text is a part by itself.
    """
    sizes = pc.binary_length(batch.column(batch.num_columns - 1)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + TEXT_AT_ONCE, "right")) - 1
        stop = min(max(stop, start + 1), start + ROWS_AT_ONCE)
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text_col: str,
    new_columns: str,
    measure: Callable[..., Sequence[pa.Array]],
    pass_keys: bool = False,
    keep_state: bool = True,
) -> DataFrame:
    """The `keep` columns of every row plus `new_columns` (a DDL string) measured from its text.

    `measure` gets a list of texts (None for null) and returns one Arrow array per new column. With
    `pass_keys` it also gets the values of the first `keep` column. Other columns of `docs` are not
    read, so their names cannot clash. Without `keep_state`, workers drop their `worker_state` after each
    task: there can be more of them than tasks at a time, and idle ones would hold on to it.
    """
    schema = StructType([*[docs.schema[c] for c in keep], *StructType.fromDDL(new_columns)])
    names, job = schema.names, uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        let_go(job)
        for batch in batches:
            for part in parts_of(batch):
                texts = part.column(part.num_columns - 1).to_pylist()
                made = measure(texts, part.column(0).to_pylist()) if pass_keys else measure(texts)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names)
        batch = part = texts = made = None  # else the last texts could not be given back
        if not keep_state:
            _STATE.clear()
            gc.collect()
        return_memory()

    return docs.select(*keep, F.col(text_col).cast("string").alias("_text")).mapInArrow(run, schema)


def crc_fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key written as text, modulo `folds`."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def keep_share(key: Column, share: Column | float, seed: int = 0) -> Column:
    """True for about `share` of the keys, chosen by hash: the same rows on every run and split."""
    share = share if isinstance(share, Column) else F.lit(float(share))
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 30)) < share * (1 << 30)


def small_side(side: DataFrame, row_bytes: int) -> DataFrame:
    """`side` marked for broadcast if its counted rows of about `row_bytes` are under the session's limit."""
    return F.broadcast(side) if side.count() * row_bytes <= broadcast_limit(side.sparkSession) else side


def fit(sample: DataFrame, train: Callable[[pa.Table], bytes]) -> bytes:
    """Run `train` over a bounded `sample` inside one executor task and return the model it packs.

    Only the model reaches the driver. The rows come sorted, so the same sample gives the same model. An
    empty sample is passed on as an empty table.
    """
    names, job = sample.columns, uuid.uuid4().hex

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        let_go(job)
        rows = [b for b in batches if b.num_rows]
        table = pa.Table.from_batches(rows) if rows else pa.table({n: pa.array([], pa.string()) for n in names})
        yield pa.RecordBatch.from_arrays([pa.array([train(table.sort_by([(n, "ascending") for n in names]))], pa.binary())], ["model"])

    return bytes(sample.repartition(1).mapInArrow(run, "model binary").first()["model"])
