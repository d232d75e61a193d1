"""Apply vectorized functions to a DataFrame's texts in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextvars import copy_context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesmart.schema import build_schema
from salesmart.session import session_settings
from salesmart.workspace import materialize, scratch_scope

# A task's working memory is tens of times the size of the text it processes at once.
SLICE_BYTES = 4 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null ``doc_id`` but different texts."""
    return F.xxhash64(sanitized_text()).alias("row_hash")


def row_key(text_hash: Column | str = "row_hash") -> Column:
    """Build a non-null, evenly distributed join key from ``doc_id`` and :func:`row_hash`."""
    return F.struct("doc_id", text_hash).alias("row_key")


def held_out(n_folds: int, fold: int) -> Column:
    """Flag rows assigned to ``fold`` by the CRC-32 of ``doc_id`` as a string, and all null ids."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return F.coalesce(assigned_fold == fold, F.lit(True))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and immediately clean up upstream shuffle files."""
    with session_settings(rows.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` with :func:`settle`, then release its scratch tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(settle, job())


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries to about ``target_bytes`` of text (the last column) each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.columns[-1]).to_numpy() + 1, dtype=np.int64
        )
        slice_ids = (
            (cumulative_bytes - 1)
            * round(cumulative_bytes[-1] / target_bytes)
            // cumulative_bytes[-1]
        )
        bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            _release_memory()
            yield batch.slice(start, end - start)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``rows`` produced by :func:`slice_batches`.

    By default Spark buffers much larger input and output batches, so this also sets the session's
    Arrow batch byte limit if none is configured.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, SLICE_BYTES)
    return rows.mapInArrow(
        lambda batches: map(func, slice_batches(batches, target_bytes)), schema
    )


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to ``schema``."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Apply ``func`` to batches of texts, returning one row per document without a shuffle.

    ``func`` returns one array per column in ``output_ddl``. These follow ``passthrough_cols``.
    """
    schema = build_schema(
        docs.select(*passthrough_cols).schema, StructType.fromDDL(output_ddl)
    )
    arrow_schema = to_arrow_schema(schema)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        *passthrough, texts = batch.columns
        return to_record_batch([*passthrough, *func(texts)], arrow_schema)

    return map_slices(
        docs.select(*passthrough_cols, sanitized_text().alias("_text")),
        process_batch,
        schema,
    )


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows of ``docs`` whose text satisfies ``predicate``, keeping all columns."""
    text_idx = [name.lower() for name in docs.columns].index("text")

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        *columns, texts = batch.filter(pa.array(predicate(batch.columns[-1]))).columns
        columns[text_idx] = pc.if_else(columns[text_idx], None, texts)
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    # Serialize the text only once, as the last column; its original position holds a null flag.
    names = ["text" if i == text_idx else f"_{i}" for i in range(len(docs.columns))]
    renamed_df = docs.toDF(*names).withColumn("text", F.col("text").cast("string"))
    input_df = renamed_df.withColumns(
        {"text": F.isnull("text"), "_text": sanitized_text()}
    )
    return map_slices(input_df, filter_batch, renamed_df.schema).toDF(*docs.columns)


def _release_memory() -> None:
    """Free unused memory, as the separate Arrow and NumPy allocators each hold their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
