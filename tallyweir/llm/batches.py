"""Utilities for running Arrow and NumPy kernels over text columns in bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Kernels need dozens of bytes of working memory per byte of text, so batches are split into slices of a few megabytes.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[..., dict[str, pa.Array | np.ndarray]]


def iter_slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Yield consecutive slices of the columns, about ``SLICE_BYTES`` each. Oversized rows are never split."""
    row_sizes = sum(map(_row_byte_sizes, columns))
    slice_ids = (np.cumsum(row_sizes) - row_sizes) // SLICE_BYTES
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(row_sizes)]
    for start, end in zip(bounds, bounds[1:]):
        yield tuple(column.slice(start, end - start) for column in columns)


def iter_text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield slices of the first column of each record batch."""
    return (texts for batch in batches for (texts,) in iter_slices(batch.column(0)))


def text_or_empty(name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit("")).alias(name)


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Set the session's Arrow batch size to ``SLICE_BYTES`` unless already configured, and return ``rows`` unchanged.

    At the default size, the JVM and Python copies of a batch use hundreds of megabytes outside the executor heap.
    """
    conf = rows.sparkSession.conf
    if _BATCH_BYTES_SETTING not in conf.getAll:
        conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return rows


def quote_column_name(name: str) -> str:
    """Quote a column name so that it resolves even if it contains dots or backticks."""
    return f"`{name.replace('`', '``')}`"


def expand_struct(
    rows: DataFrame, fields: Column, field_names: Iterable[str]
) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is passed through a generator to stop Catalyst from re-evaluating it for each downstream filter.
    """
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = [
        quote_column_name(name)
        for name in rows.columns
        if name.lower() not in replaced_names
    ]
    return rows.select(*passthrough_cols, inline(array(fields)))


def apply_arrow_kernel(
    rows: DataFrame, start: Callable[[], Kernel], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same names. Only ``inputs`` are sent to Python workers.

    ``start`` is a factory called once per task. The kernel it returns maps a slice of the inputs to the new columns.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Arrow's default pool would retain its peak allocation on top of the heap shared by NumPy and the tokenizers.
        pa.set_memory_pool(pa.system_memory_pool())
        kernel = None
        for batch in batches:
            kernel = kernel or start()
            for columns in iter_slices(
                *(batch if isinstance(batch, tuple) else [batch])
            ):
                outputs = kernel(*columns)
                yield pa.StructArray.from_arrays(
                    [_typed(outputs[field.name], field.type) for field in fields],
                    fields=fields,
                )

    return expand_struct(
        limit_arrow_batch_size(rows),
        arrow_udf(run_kernel, output_schema)(*inputs),
        output_schema.names,
    )


def _typed(values: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _row_byte_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return 4 * pc.list_value_length(column).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
