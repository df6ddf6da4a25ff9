"""Run vectorized functions on executors over size-bounded chunks of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitmill.llm.arrays import lengths_to_offsets, find_runs
from hitmill.llm.columns import unique_column_name, flatten_struct

CHUNK_BYTES = 2 * 2**20
_ROW_OVERHEAD_BYTES = 256

# Takes a chunk of the input and returns one array or list per output column.
BatchFunction = Callable[[pa.RecordBatch], Sequence]


def add_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    batch_fn: BatchFunction,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns, computed per row by ``batch_fn``. Only ``inputs`` leave the JVM."""
    output_schema = StructType.fromDDL(schema)
    map_batches = _make_chunked_mapper(batch_fn, output_schema, chunk_bytes)

    @F.arrow_udf(output_schema)
    def compute_columns(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for result in map_batches(map(pa.RecordBatch.from_struct_array, structs)):
            yield result.to_struct_array()

    struct_col = unique_column_name(df, "computed")
    input_struct = F.struct(*[column.alias(name) for name, column in inputs.items()])
    # Without the explode, a filter on one of the new columns would evaluate the UDF again.
    result_struct = F.explode(F.array(compute_columns(input_struct)))
    return flatten_struct(df.withColumn(struct_col, result_struct), struct_col)


def flat_map_batches(
    df: DataFrame, batch_fn: BatchFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply ``batch_fn`` to each chunk of ``df``. A chunk can produce any number of rows."""
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        _make_chunked_mapper(batch_fn, output_schema, chunk_bytes), output_schema
    )


def _make_chunked_mapper(
    batch_fn: BatchFunction, output_schema: StructType, chunk_bytes: int
):
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in zip(
                *find_runs(
                    lengths_to_offsets(_estimate_row_sizes(batch))[:-1] // chunk_bytes
                )
            ):
                values = batch_fn(batch.slice(start, end - start))
                arrays = [
                    pa.array(v, field.type)
                    for v, field in zip(values, arrow_schema, strict=True)
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return map_batches


def _estimate_row_sizes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = np.full(batch.num_rows, _ROW_OVERHEAD_BYTES)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 8 * pc.list_value_length(column).fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes
