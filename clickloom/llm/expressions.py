"""Column expressions over texts and arrays, made of built-in functions only."""

import json
import operator
import string
from base64 import b64encode
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Once A-Z are lower-cased, all ASCII characters but digits and letters separate words.
WORD_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else, so that no offset moves and no locale matters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), WORD_SEPARATORS), "")


def constant_array(values: Iterable[float | str | bytes], element_type: str) -> Column:
    """An array that is sent as one literal, however long it is, and parsed once for the plan."""
    listed = json.dumps(list(values), default=lambda data: b64encode(data).decode())
    return F.from_json(F.lit(listed), f"array<{element_type}>")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often and however deep in a loop ``use`` refers to it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Combine each element of an array with all before it, as for running sums or maxima.

    Strides double, which takes n log n steps; appending to an accumulator would take n squared.
    """

    def widen(done: Column, stride: Column) -> Column:
        return F.transform(
            done,
            lambda own, at: F.when(at < stride, own).otherwise(
                combine(done[at - stride], own)
            ),
        )

    def scan(items: Column) -> Column:
        strides = constant_array((1 << bit for bit in range(31)), "int")
        return F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(items)), items, widen
        )

    return let(values, scan)


def max_preceding_end(spans: Column) -> Column:
    """For each span of an array, the greatest ``end`` of the spans before it; -1 for the first."""
    ends = F.array_prepend(spans["end"], -1)
    return prefix_scan(F.slice(ends, 1, F.size(spans)), F.greatest)


def find_matches(
    text: Column, pattern: Column, measure: Callable[[Column], Column] = F.length
) -> Column:
    """The leftmost non-overlapping matches as structs of ``start``, ``end`` and ``text``.

    Offsets add up the ``measure`` of what came before, by default code points; ``end`` is
    exclusive. The pattern must not match the empty text.
    """

    def placed(found: Column) -> Column:
        gaps = F.when(F.size(found) == 0, found).otherwise(
            F.slice(F.split(text, pattern), 1, F.size(found))
        )
        ends = prefix_scan(
            F.zip_with(gaps, found, lambda gap, match: measure(gap) + measure(match))
        )
        return F.zip_with(
            found,
            ends,
            lambda match, end: F.struct(
                (end - measure(match)).alias("start"),
                end.alias("end"),
                match.alias("text"),
            ),
        )

    return let(F.regexp_extract_all(text, pattern, 0), placed)


def range_bucket_index(key: Column, bounds: Sequence[int] | Sequence[bytes]) -> Column:
    """How many of the ascending bounds are at most the key, found by binary search."""
    if not bounds:
        return F.lit(0)
    table = constant_array(
        bounds, "binary" if isinstance(bounds[0], bytes) else "bigint"
    )
    steps = constant_array(
        (1 << bit for bit in reversed(range(len(bounds).bit_length()))), "int"
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            F.get(table, low + step - 1) <= key, low + step
        ).otherwise(low),
    )


def concat_sorted_distinct(values: Column) -> Column:
    """The distinct non-null values of an array, sorted as strings and joined by commas."""
    return F.array_join(
        F.array_sort(F.array_distinct(values.cast("array<string>"))), ","
    )
