"""Column-wise conversion between Arrow batches and native Python values."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import pyarrow as pa

ROWS_PER_BATCH = 10_000


def to_values(array: pa.Array) -> list:
    """Convert an Arrow array to a list, with ``None`` for nulls, tuples for structs and lists for arrays.

    Avoids ``to_pylist`` where possible: it builds an Arrow scalar per value, which costs more than
    most functions applied to the values.
    """
    if pa.types.is_string(array.type) or (
        pa.types.is_integer(array.type) and not array.null_count
    ):
        return array.to_numpy(zero_copy_only=False).tolist()
    if pa.types.is_struct(array.type):
        values = list(to_tuples(array.flatten()))
    elif pa.types.is_list(array.type):
        items = to_values(array.values)
        values = [items[start:end] for start, end in pairwise(to_values(array.offsets))]
    else:
        return array.to_pylist()
    for position in array.is_null().to_numpy(zero_copy_only=False).nonzero()[0]:
        values[position] = None
    return values


def to_tuples(arrays: Iterable[pa.Array]) -> Iterator[tuple]:
    """Zip equal-length Arrow arrays into row tuples."""
    return zip(*map(to_values, arrays))


def to_arrays(rows: Sequence[tuple], schema: pa.Schema) -> list[pa.Array]:
    """Convert rows to one Arrow array per schema field. Raise if a row has the wrong number of fields."""
    columns = zip(*rows, strict=True)
    return [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield the rows as record batches of at most ``ROWS_PER_BATCH`` rows."""
    for chunk in batched(rows, ROWS_PER_BATCH):
        yield pa.record_batch(to_arrays(chunk, schema), schema.names)
