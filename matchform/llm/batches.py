"""Apply vectorized functions to a DataFrame's text column in small Arrow slices."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from matchform.llm.texts import sanitize_text
from matchform.operators.rows import quoted
from matchform.session import ship_library

# Bounds Python worker memory, since vectorized code needs tens of bytes per character.
SLICE_BYTES = 2**19
_COMPRESSION_LEVEL = 6


def _get_row_sizes(values: pa.Array) -> np.ndarray:
    """Return the length of each string (in bytes) or list. For structs, use the first field."""
    if pa.types.is_struct(values.type):
        return _get_row_sizes(values.field(0))
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_fn(values).to_numpy()


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield contiguous row slices, each smaller than `SLICE_BYTES` excluding its last row."""
    sizes = _get_row_sizes(values)
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    output_ddl: str,
    keep: Sequence[str] | None = None,
    source: Column | None = None,
) -> DataFrame:
    """Return the `keep` columns of `docs` (default: all) followed by those in `output_ddl`.

    `batch_fn` maps an array of `sanitize_text` values, or of `source` values, to one array per new
    column. It is broadcast, so any model it references is loaded once per worker and retains its
    caches.
    """
    spark = docs.sparkSession
    ship_library(spark)
    broadcast_fn = spark.sparkContext.broadcast(CompressedPickle(batch_fn))
    added_schema = StructType.fromDDL(output_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_cols = [
        name
        for name in (docs.columns if keep is None else keep)
        if name.lower() not in added_schema.names
    ]
    # Use positional aliases for Arrow so the caller's column names never collide or need quoting.
    input_df = docs.select(
        *(quoted(name).alias(f"_{i}") for i, name in enumerate(passthrough_cols)),
        (sanitize_text() if source is None else source).alias("_source"),
    )
    schema = StructType([*input_df.schema.fields[:-1], *added_schema])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *passthrough, values = batch.columns
            if pa.types.is_large_string(values.type):
                values = values.cast(pa.string())
            for rows in iter_slices(values):
                results = map(_as_arrow, broadcast_fn.value(values[rows]), arrow_types)
                yield pa.record_batch(
                    [*(array[rows] for array in passthrough), *results], schema.names
                )
            pa.default_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough_cols, *added_schema.names
    )


class CompressedPickle:
    """Wrapper that unpickles to the wrapped function or model, even one from a script or notebook.

    The payload is compressed because Spark keeps several copies of collected or broadcast data.
    """

    def __init__(self, value: object):
        self._packed = zstandard.compress(cloudpickle.dumps(value), _COMPRESSION_LEVEL)

    def __reduce__(self):
        return _deserialize, (self._packed,)


def _deserialize(packed: bytes) -> object:
    return cloudpickle.loads(zstandard.decompress(packed))


def _as_arrow(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
