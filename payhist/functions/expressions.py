"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

# 2^32: turns an unsigned 32-bit hash into a number in [0, 1).
TWO_POW_32 = 4294967296.0


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that every later step sees one kind of gap."""
    return F.nanvl(c, F.lit(None).cast("double"))


def md5_u32(text: Column) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, as an unsigned 32-bit number (bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def md5_bucket(value: Column, buckets: int) -> Column:
    """Stable bucket of a value's text: ``md5_u32(text) % buckets``, the same in every run."""
    return (md5_u32(value.cast("string")) % F.lit(buckets)).cast("int")


def md5_uniform(*parts: Column, sep: str = "|") -> Column:
    """A reproducible draw in [0, 1) from the text ``p1|p2|...``."""
    return md5_u32(F.concat_ws(sep, *[p.cast("string") for p in parts])) / F.lit(TWO_POW_32)


def render_key_part(c: Column, dtype: DataType) -> Column:
    """Text of one client key part.

    Integers print as digits; doubles print in their shortest plain decimal form
    with at least one decimal (``194.0``, ``0.0001``, ``1000000000000000.0``);
    text is copied unchanged.
    """
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, IntegralType):
        return c.cast("string")
    if isinstance(dtype, (DoubleType, FloatType)):
        return plain_decimal(c.cast("double").cast("string"))
    return c.cast("string")


def plain_decimal(text: Column) -> Column:
    """A number's text without an exponent: ``1.25E-4`` becomes ``0.000125``; text without one stays."""
    form = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, power = F.regexp_extract(text, form, 1), F.regexp_extract(text, form, 4).try_cast("int")
    # Java writes a bare power of ten with a zero after the point, which is no digit of the number.
    decimals = F.regexp_replace(F.regexp_extract(text, form, 3), "0+$", "")
    digits = F.concat(F.regexp_extract(text, form, 2), decimals)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    after = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, F.lit("0")), F.lit("."),
                     F.when(after == "", "0").otherwise(after))
    return F.when(F.contains(text, F.lit("E")), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(text)


def class1_probability(logit0: Column, logit1: Column) -> Column:
    """Softmax probability of class 1 from two logits, without overflow."""
    m = F.greatest(logit0, logit1)
    e0 = F.exp(logit0 - m)
    e1 = F.exp(logit1 - m)
    return e1 / (e0 + e1)


def logsumexp2(a: Column, b: Column) -> Column:
    """``log(exp(a) + exp(b))`` computed without overflow."""
    m = F.greatest(a, b)
    return m + F.log1p(F.exp(-F.abs(a - b)))


def two_class_cross_entropy(logit0: Column, logit1: Column, label: Column) -> Column:
    """``logsumexp(z) - z[label]`` for a 0/1 label."""
    picked = F.when(label.cast("int") == 1, logit1).otherwise(logit0)
    return logsumexp2(logit0, logit1) - picked
