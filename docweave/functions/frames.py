"""pandas frames with column types taken from a Spark schema, and Arrow batches of bounded size.

Arrow conversion of pandas output is strict about types; an empty list or a
list of Python objects gives an untyped column, so outputs are built here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

_DTYPES = {"long": "int64", "integer": "int32", "short": "int16", "double": "float64", "float": "float32", "boolean": "bool"}

# Bytes of text or file content that a Python stage turns into objects at once.
SLICE_BYTES = 4_000_000


def sliced(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about `SLICE_BYTES` of `column`, or a single longer value.

    Spark fills its batches by rows, whose texts may add up to gigabytes.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def pandas_dtype(data_type) -> str:
    return _DTYPES.get(data_type.typeName(), "object")


def typed_frame(data: dict, schema: StructType) -> pd.DataFrame:
    """A frame holding `data` (column name to values) with the schema's column types."""
    return pd.DataFrame(
        {f.name: pd.Series(data.get(f.name, []), dtype=pandas_dtype(f.dataType)) for f in schema.fields}
    )
