"""Running a Python function over whole texts in bounded pieces, inside Spark's tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 4_000_000


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``most`` bytes each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def map_texts(docs: DataFrame, keep: Sequence[str], text: str, fields: Sequence[StructField],
              prepare: Callable[[], Callable[[list[str]], list]],
              piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Columns ``keep`` of every row, followed by ``fields`` computed from its whole text.

    ``prepare`` runs once per task and returns a function from a list of texts to one
    sequence of values per field. A null text counts as empty. Only the named columns
    travel to Python, about ``piece_bytes`` of text at a time, so extra columns of any name do no
    harm and very long texts only make their own piece larger.
    """
    kept = [docs.schema[name] for name in keep]
    out = StructType([*kept, *fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = batch.column(len(kept))
            for start, stop in pieces(texts, piece_bytes):
                values = compute([t or "" for t in texts.slice(start, stop - start).to_pylist()])
                columns = [batch.column(i).slice(start, stop - start) for i in range(len(kept))]
                columns += [pa.array(v, type=arrow.field(len(kept) + i).type)
                            for i, v in enumerate(values)]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return docs.select(*[F.col(f"`{name}`") for name in keep],
                       F.col(f"`{text}`").alias("_text")).mapInArrow(run, out)
