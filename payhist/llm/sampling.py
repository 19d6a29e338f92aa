"""Bounded samples of labelled rows, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payhist.llm.tables import narrow, written


def labelled_sample(rows: DataFrame, id_col: str, group: str, size: int) -> DataFrame:
    """``id_col, group`` of at most ``size`` rows of each group, the same ones on every run.

    ``rows`` should hold just these two columns, so that the choice moves no texts.
    Every row draws a number from its id.  Those above what the group's share
    calls for, with some to spare, go before the rest is put in order, so a group
    of any size orders little more than the sample.
    """
    draw = F.shiftrightunsigned(F.xxhash64(id_col), 11) / float(1 << 53)
    # Groups are few, as a rule; then no row is moved before most are left out, however many one group has.
    counts = narrow(written(rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_rows")), "group-sizes"))
    near = rows.withColumn("_draw", draw).join(counts, F.col(group) == F.col("_group")).where(
        F.col("_draw") * F.col("_rows") <= 1.25 * size + 10)
    order = Window.partitionBy(group).orderBy("_draw", id_col)
    return near.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= size).select(id_col, group)


def fold(id_col: str, folds: int) -> Column:
    """A row's fold from 0 on: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds
