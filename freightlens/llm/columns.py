"""Run a per-text function next to the rows of a DataFrame.

``annotate`` is the frame around every operator that judges one text at a
time: Spark partitions the rows, each task receives Arrow batches, and the
function sees them in slices of bounded size, so memory does not depend on the
number or the length of a batch's texts (only on the longest single text).
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, text: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most ``max_bytes`` of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if held and held + size > max_bytes:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield batch.slice(start)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, extended until no column of ``df`` bears it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(docs: DataFrame, judge: Callable[[], Callable[[pa.Array], pa.Array]], result: str,
             text: str = "text", into: str = "result", known: str | None = None) -> DataFrame:
    """``docs`` with a struct column ``into`` that holds what ``judge`` says of each text.

    ``judge()`` is called once per task and returns the function from a string
    array (nulls kept) to a struct array of the fields in ``result``, a DDL
    schema. An existing column named ``into``, in any case, is replaced, as by ``withColumn``. The function
    also gets the column ``known``, if one is named.
    """
    docs = docs.select(*[c for c in docs.columns if c.lower() != into.lower()])
    fields = T.StructType.fromDDL(result)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        say = judge()
        for batch in batches:
            for part in text_slices(batch, text):
                given = [part.column(c) for c in (text, known) if c]
                yield pa.RecordBatch.from_arrays([*part.columns, say(*given)], names=[*part.schema.names, into])
        del say
        gc.collect()  # what a judge remembers refers to itself, and the next task in this process needs the room

    return docs.mapInArrow(run, schema)


def struct(**columns: object) -> pa.StructArray:
    """A struct array from Arrow arrays, numpy arrays or lists."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))
