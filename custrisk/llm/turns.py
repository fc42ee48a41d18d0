"""What the conversation operators share: marks of turns, and runs of equal keys in sorted batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column
from pyspark.sql import functions as F


def turn_hash(role: Column, text: Column) -> Column:
    """16 bytes that tell turns apart by role and text."""
    told = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.substring(F.sha2(told.cast("binary"), 256), 1, 32))


def _slices(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.RecordBatch]]:
    for batch in batches:
        if batch.num_rows:
            runs, start = pa.compute.run_end_encode(batch.column(key)), 0
            for end, value in zip(runs.run_ends.to_pylist(), runs.values.to_pylist()):
                yield value, batch.slice(start, end - start)
                start = end


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each key of sorted batches with its rows, as slices that are read only when asked for."""
    for value, parts in groupby(_slices(batches, key), itemgetter(0)):
        yield value, (part for _, part in parts)
