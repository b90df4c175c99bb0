"""Column functions for spans: arrays of structs with a zero-based ``start`` and an exclusive ``stop``."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; in an array function Spark would recompute it per element."""
    return F.transform(F.array(value), body)[0]


def span(start: Column, stop: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), stop.alias("stop"))


def running_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums in a logarithmic number of passes over the array."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
            values,
            scan_step,
        )

    return let(numbers.cast("array<int>"), scan)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_sorted_bounds(starts: Column, stops: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda start, i: F.coalesce(start > F.get(stops, i - 1), F.lit(True)),
        )
        merged_stops = F.filter(
            stops, lambda stop, i: F.coalesce(stop < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_stops, span)

    sorted_bounds = let(
        spans, lambda arr: span(F.sort_array(arr["start"]), F.sort_array(arr["stop"]))
    )
    return let(
        sorted_bounds,
        lambda bounds: merge_sorted_bounds(bounds["start"], bounds["stop"]),
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"]
    )


def slices_inside_spans(value: Column, spans: Column) -> Column:
    """Return the slice of a binary value covered by each span."""
    return let(
        value,
        lambda data: F.transform(
            spans, lambda s: data.substr(s["start"] + 1, s["stop"] - s["start"])
        ),
    )


def slices_outside_spans(value: Column, spans: Column) -> Column:
    """Return the slices of a binary value before, between and after ``merged`` spans."""

    def find_gaps(arr: Column) -> Column:
        return F.zip_with(
            F.array_prepend(arr["stop"], 0),
            F.array_append(arr["start"], F.length(value)),
            span,
        )

    return slices_inside_spans(value, let(spans, find_gaps))


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Like ``slices_outside_spans``, but for a string with spans measured in code points.

    Spark scans a string from the start for every substring, so this slices a fixed-width UTF-32 copy instead.
    """

    def decode_utf32(part: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
        return F.decode(F.concat(F.lit(BOM_UTF32_BE), part), "UTF-32")

    byte_spans = F.transform(spans, lambda s: span(4 * s["start"], 4 * s["stop"]))
    return F.transform(
        let(
            F.encode(text, "UTF-32"),
            lambda encoded: slices_outside_spans(encoded, byte_spans),
        ),
        decode_utf32,
    )
