"""Running a function per row of selected columns inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A result batch goes back to Spark at so many rows or bytes of text.
ROWS, BYTES = 20_000, 4 << 20


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterator[tuple]]], schema: str) -> DataFrame:
    """Apply a function to each row of ``df``; it yields the result rows as tuples.

    ``make`` runs once per task and returns the function, so that models and
    dictionaries load once.  The function gets the row's values by position.
    Results leave in batches of bounded size, however long a text is.
    """
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def batch_of(rows):
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields, strict=True)],
                                          names=fields.names)

    def run(batches):
        each = make()
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            columns = batch.columns
            for i in range(batch.num_rows):
                for row in each(*[c[i].as_py() for c in columns]):
                    rows.append(row)
                    size += sum(len(x) for x in row if isinstance(x, (bytes, str)))
                    if len(rows) >= ROWS or size >= BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
        if rows:
            yield batch_of(rows)

    return df.mapInArrow(run, schema)
