"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    log2,
    lower,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling in O(n log n). Appending one by one would cost O(n^2)."""

    def add_shifted(totals: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), offset), totals), 1, size(totals))
        return zip_with(totals, shifted, lambda total, previous: total + previous)

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(steps, values, add_shifted)

    return eval_once(numbers, scan)


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions with an operator's temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, exclude: Iterable[str] = ()) -> list[Column]:
    """Unpack :func:`pack_row` into the columns of ``df``. ``exclude`` names those that the operator's results replace."""
    return [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in exclude
    ]
