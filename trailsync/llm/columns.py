"""Add columns computed in Python from one column, batch by batch, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: A task hands over at most about this many bytes of the column at a time.
SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows that hold about SLICE_BYTES of the column, one row at least."""
    if not batch.num_rows:
        return
    each = max(1, int(SLICE_BYTES * batch.num_rows / max(1, batch.column(column).nbytes)))
    for start in range(0, batch.num_rows, each):
        yield batch.slice(start, each)


def add_columns(
    df: DataFrame, column: str, work: Callable[[list], dict], fields: str, keep: list[str]
) -> DataFrame:
    """The columns ``keep`` of each row, then ``fields`` (a DDL string) computed from ``column``.

    ``work`` gets a list of the column's values, None included, and returns for
    each field a list or Arrow array with one value a row. Other columns of
    ``df`` are not read.
    """
    new = StructType.fromDDL(fields)
    schema = StructType([df.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                made = work(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in keep]
                    + [x if isinstance(x := made[f.name], pa.Array) else pa.array(x, ARROW[f.dataType.simpleString()]) for f in new],
                    names=schema.names,
                )

    return df.select(*dict.fromkeys([*keep, column])).mapInArrow(run, schema)


ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<struct<start:int,end:int>>": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
    "array<struct<item_id:string,start:int,end:int>>": pa.list_(
        pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    ),
    "array<struct<kind:string,start:int,end:int>>": pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    ),
}
