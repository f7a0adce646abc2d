"""Helpers for processing text with Python in Spark tasks, with memory bounded by bytes rather than row count."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from account_pulse.sources.files import resolve_hadoop_path
from account_pulse.sources.workspace import make_unique_path

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet = WeakSet()
_package_lock = threading.Lock()


def text_of(column: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def select_id_and_text(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ID as a long ``doc_id`` and the normalized text as ``text``."""
    return docs_df.select(
        col(id_col).cast("long").alias("doc_id"), text_of(text_col).alias("text")
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches into slices of at most roughly ``SLICE_BYTES``. An oversized row gets its own batch."""
    for batch in batches:
        if batch.num_rows > 1 and batch.nbytes > SLICE_BYTES:
            yield from split_batches(
                [batch.slice(0, batch.num_rows // 2), batch.slice(batch.num_rows // 2)]
            )
        elif batch.num_rows:
            yield batch


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of about ``target_rows`` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def as_matrix(values: pa.Array | pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """Decode a non-empty array of equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], ddl: str
) -> DataFrame:
    """Run ``mapInArrow`` with this package available on the executors."""
    distribute_package(df.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        yield from transform(batches)
        # Workers are reused across tasks, and Arrow would otherwise hold freed buffers until the worker exits.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, ddl)


def map_groups(
    df: DataFrame, keys: list[str], transform: Callable[[pa.Table], pa.Table], ddl: str
) -> DataFrame:
    """Run ``applyInArrow`` with this package available on the executors. The caller must bound group sizes."""
    distribute_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: transform(group), ddl)


def map_partitions(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], ddl: str
) -> DataFrame:
    """Stream each partition through a tuple generator, buffering only one slice of input and one of output."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    var_width_indices = [
        i for i, field in enumerate(schema) if not pa.types.is_primitive(field.type)
    ]

    def to_record_batch(results: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [
                pa.array(values, field.type)
                for values, field in zip(zip(*results), schema)
            ],
            schema,
        )

    def process_batches(batches: Batches) -> Batches:
        results, estimated_bytes = [], 0
        for result in transform(
            row for batch in split_batches(batches) for row in _iter_rows(batch)
        ):
            results.append(result)
            estimated_bytes += 16 * len(result) + sum(
                len(result[i]) for i in var_width_indices if result[i] is not None
            )
            if estimated_bytes >= 4 * SLICE_BYTES:
                yield to_record_batch(results)
                results, estimated_bytes = [], 0
        if results:
            yield to_record_batch(results)

    return map_batches(df, process_batches, ddl)


def apply_text_udf(
    func: Callable[..., tuple], ddl: str, *columns: Column | str
) -> Column:
    """Return a struct column with ``func(text, ...)`` evaluated for each row, without a shuffle or join."""
    return apply_row_udf(func, ddl, *map(text_of, columns))


def apply_row_udf(
    func: Callable[..., tuple], ddl: str, *columns: Column | str
) -> Column:
    """Like :func:`apply_text_udf`, but for columns of any type. Nulls are passed as None and structs as dicts."""
    distribute_package(SparkSession.active())
    schema = StructType.fromDDL(ddl)
    arrow_type = pa.struct(to_arrow_schema(schema))

    def evaluate_batch(*arrays):
        batches = split_batches(
            [pa.record_batch(list(arrays), names=[str(i) for i in range(len(arrays))])]
        )
        results = [
            pa.array([func(*row) for row in _iter_rows(batch)], arrow_type)
            for batch in batches
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return arrow_udf(evaluate_batch, schema)(*columns)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip archive in the shared directory, once per application."""
    context = spark.sparkContext
    with _package_lock:
        # A package that runs from an archive was already distributed with ``--py-files``.
        if context in _contexts_with_package or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        file_system, archive_path = resolve_hadoop_path(
            spark, f"{make_unique_path(spark, 'library')}.zip"
        )
        stream = file_system.create(archive_path, False)
        try:
            stream.write(buffer.getvalue())
        finally:
            stream.close()
        context.addPyFile(file_system.makeQualified(archive_path).toString())
        _contexts_with_package.add(context)
