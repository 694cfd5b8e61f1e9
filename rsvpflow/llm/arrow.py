"""Small helpers to run Arrow-batch functions as Spark stages."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rsvpflow.llm.words import SLICE_BYTES, text_slices


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], dict | None], schema: str, by_text: str | None = None, size: int = SLICE_BYTES
) -> DataFrame:
    """Apply function to every batch; it returns columns by name, in the schema's order, or None.

    With by_text, batches are cut so that this column holds about size bytes of text in each,
    however many rows Spark sends at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts = text_slices(batch[by_text], size) if by_text else [(0, batch.num_rows)]
            for first, last in cuts:
                if last > first and (columns := function(batch.slice(first, last - first))) is not None:
                    yield pa.RecordBatch.from_pydict(columns)

    return frame.mapInArrow(run, schema)
