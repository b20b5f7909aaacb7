"""Run a plain Python function over one text column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_ROWS = 1_000


def map_rows(df: DataFrame, columns: list[str], schema: StructType,
             start: Callable[[], Callable[..., Iterable[tuple]]]) -> DataFrame:
    """Apply a generator to every row of ``columns`` and return the rows it yields.

    ``start`` runs once per task and returns the row function, so tables that the function needs are
    built once.  Output is handed back in blocks of at most ``BLOCK_ROWS`` rows, so a very long text
    never has all its rows in memory at once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_function, out_schema, block = start(), to_arrow_schema(schema), []

        def flush() -> pa.RecordBatch:
            values = list(zip(*block))
            return pa.RecordBatch.from_arrays(
                [pa.array(column, type=field.type) for column, field in zip(values, out_schema)], schema=out_schema)

        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns))):
                for out in row_function(*row):
                    block.append(out)
                    if len(block) >= BLOCK_ROWS:
                        yield flush()
                        block = []
        if block:
            yield flush()

    return df.select(*columns).mapInArrow(run, schema)
