"""A training mixture in which each source gets its share, by Efraimidis-Spirakis sampling.

Every document draws an exponential key, divided by its quality weight; the
smallest keys of a source form a weighted sample without replacement, whatever
its size.  A source whose share exceeds what it has is first taken whole, as
often as it fits, and only the rest is sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payhist.llm.tables import narrow, written
from payhist.operators.ordering import grouped_prefix_sums, row_numbers

#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
#: Words of the mixture for each word of the input, and the most that a source is repeated.
MIX_SHARE, MOST_EPOCHS = 1.5, 2
#: Stands for weights that are missing or not above it.
LEAST_WEIGHT = 1e-9
WORD = r"[^\x20\x09-\x0D]+"


def quality_weight(text: Column, size: Column) -> Column:
    """0.1 to 1: falls with the number of symbols for each word."""
    symbols = F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s]"))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - symbols / (3 * F.nullif(size, F.lit(0)))), F.lit(0.1))


def source_targets(sources: DataFrame) -> DataFrame:
    """``source, source_size, target`` for a table of ``source, source_size``.

    All sources share ``MIX_SHARE`` of all words by weight.  None gets more than
    ``MOST_EPOCHS`` times its size; what exceeds that is shared by the others.
    """
    ranked = row_numbers(sources.withColumn("_last", F.col("source").isNull()), [], ["_last", "source"], "place")
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (F.col("place") % len(SOURCE_WEIGHTS) + 1).cast("int"))
    table = written(ranked.select("source", "source_size", weight.cast("double").alias("weight")), "sources")
    most = F.col("source_size") * MOST_EPOCHS
    total = (table.agg(F.sum("source_size")).first()[0] or 0) * MIX_SHARE
    # The words for each unit of weight rise until no further source reaches its limit.
    level, before = 0.0, -1.0
    while level != before:
        full = most <= F.col("weight") * level
        spent, open_weight = table.agg(F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                       F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        before = level
        level = max(level, (total - spent) / open_weight) if open_weight else level
    return table.select("source", "source_size",
                        F.least(most.cast("double"), F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                seed: int = 17, weight_col: str | None = None) -> DataFrame:
    """For each document: its id, ``size``, ``source_size, target``, and the words ``taken`` by the mixture.

    Sizes are words.  Complete epochs of a source come first; of the rest, whole
    documents are taken by ascending key while at least half of one fits, so
    ``taken`` is a multiple of ``size``.  Null texts and texts without words have
    size 0.  Null is a source of its own.  The same input and seed give the same
    mixture.  Ids must be unique and not null.

    ``weight_col`` holds each document's quality, such as a classifier's score: of
    two documents of a source, one with twice the weight is twice as likely to be
    drawn next.  Missing, negative and zero weights are drawn last.  Without it, texts
    with few symbols for each word weigh more.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"),
                        F.col(text_col).alias("text"), F.col(weight_col).cast("double").alias("weight") if weight_col
                        else quality_weight(F.col(text_col), size).alias("weight"))
    weight = F.greatest(F.lit(LEAST_WEIGHT), F.nanvl("weight", F.lit(LEAST_WEIGHT)))
    draw = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = written(sized.select("id", "source", "size", (-F.log(draw) / weight).alias("key")), "mixture-keys")
    targets = narrow(written(source_targets(keyed.groupBy("source").agg(F.sum("size").alias("source_size"))), "targets")
                     .withColumnRenamed("source", "_source"))
    # Running sums within a source, cut over tasks however large the source is.
    summed = grouped_prefix_sums(keyed, ["source"], ["key", "id"], {"earlier": F.col("size")})
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    rest = F.col("target") - epochs * F.col("source_size")
    once_more = (F.col("earlier") + F.col("size") / 2 <= rest).cast("long")
    return summed.join(targets, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.least(epochs + once_more, F.lit(MOST_EPOCHS))).cast("long").alias("taken"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
