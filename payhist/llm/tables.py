"""Intermediate tables in the session's shared checkpoint folder, and joins that broadcast only what is known to be small."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payhist.session import work_path

#: Rows of a few numbers each that a join may broadcast: some tens of megabytes.
BROADCAST_ROWS = 500_000
#: Bytes of text that a task unpacks at once.
PART_BYTES = 1 << 22

#: For each call of ``written_alone`` that runs, the folders that were written within.
_made: list[list[str]] = []


def others(df: DataFrame, *names: str) -> list[str]:
    """The columns of ``df`` aside from ``names``, which an operator sets anew; case does not count."""
    return [c for c in df.columns if c.lower() not in names]


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so that a lost executor costs one read, and fixes the
    rows where several later steps must see the same ones.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    for within in _made[-1:]:
        within.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written_alone(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``build`` returns, then delete the intermediate tables that it wrote on the way.

    Nothing that outlives the call may read those tables.  Shuffle files of the
    finished steps go too: Spark deletes them once its driver has collected the
    plans that used them, which a driver with free memory does late.
    """
    _made.append([])
    try:
        found = written(build(), name)
    finally:
        *passing, last = _made.pop() or [None]
    spark = found.sparkSession
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    spark._jvm.System.gc()
    for around in _made[-1:]:
        around.append(last)
    return found


def narrow(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of short rows for broadcast if it has at most ``rows`` rows; beyond that, Spark shuffles it."""
    return F.broadcast(df) if df.count() <= rows else df


def text_parts(batches: Iterator[pa.RecordBatch], text_col: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``PART_BYTES`` of text, so that a batch of long texts is never unpacked whole."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), batch.num_rows]):
            yield batch.slice(start, stop - start)


def map_texts(docs: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: StructType) -> DataFrame:
    """Like ``mapInPandas`` for tables with a ``text``, but ``run`` gets them in ``text_parts``."""
    arrow = to_arrow_schema(schema)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in run(part.to_pandas() for part in text_parts(batches)):
            yield pa.RecordBatch.from_pandas(frame, schema=arrow, preserve_index=False)

    return docs.mapInArrow(parts, schema)
