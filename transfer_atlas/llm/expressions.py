"""Column expressions shared by the text operators. All run in the JVM, without Python UDFs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    crc32,
    get,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

FOLDS = 5


def sanitised_text(column: str = "text") -> Column:
    """Return a column as valid UTF-8 text, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a composite key of id and text hash to distinguish documents with null or reused ids.

    Keys are null-safe in equality comparisons and sort by id, nulls last.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitised_text()).alias("text_hash"),
    )


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(True))


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a string's UTF-8 bytes as lowercase hex."""
    return sha2(text, 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1), exponent)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan in log n passes; appending would copy it n times."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = _power_of_two(level)
        return transform(
            totals,
            lambda x, i: when(i >= stride, combine(totals[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        levels = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(levels, array, scan_step)

    return let(values, scan)


def sorted_contains(values: Column, target: Column) -> Column:
    """Return whether a non-empty sorted array contains ``target``, using binary search."""

    def advance(index: Column, level: Column) -> Column:
        next_index = index + _power_of_two(level)
        return when(get(values, next_index) <= target, next_index).otherwise(index)

    levels = sequence(log2(size(values)).cast("int"), lit(0))
    return get(values, aggregate(levels, lit(0), advance)) == target
