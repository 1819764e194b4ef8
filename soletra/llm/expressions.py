"""Building blocks for column expressions that scale linearly with text length."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_POINT_BYTES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`; inside array functions Spark would evaluate it at each use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the prefix sums of an array, or a scan with another associative operation, in log2(size) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return let(values, scan)


def to_code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 which, unlike a string, can be sliced without scanning from the start."""
    return F.encode(text, "UTF-32")


def slice_code_points(code_points: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based range [`start`, `end`) of a `to_code_points` result to a string."""
    chunk = F.substring(
        code_points, start * CODE_POINT_BYTES + 1, (end - start) * CODE_POINT_BYTES
    )
    # Decoding strips a leading byte-order mark, so prepend one to preserve any that belongs to the text.
    return F.decode(F.concat(F.lit(BOM_UTF32_BE), chunk), "UTF-32")
