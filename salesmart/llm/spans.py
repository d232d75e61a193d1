"""Column expressions for text spans: structs with ``start`` and ``end`` offsets in code points.

All expressions run entirely in the JVM, in near-linear time regardless of the number of spans.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array in a logarithmic number of doubling steps."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)


def encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so :func:`slice_utf32` can index it without scanning."""
    return F.encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    sliced = F.substring(
        encoded, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")
    )
    # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text itself.
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), sliced), "UTF-32")


def outermost(spans: Column) -> Column:
    """Drop spans contained in an earlier span. ``spans`` must be sorted by start."""
    return let(
        _running_max_end(spans),
        lambda max_ends: F.filter(spans, lambda span, i: span["end"] > max_ends[i]),
    )


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def sum_lengths(max_ends: Column) -> Column:
        added_lengths = F.transform(
            spans,
            lambda span, i: max_ends[i + 1] - F.greatest(span["start"], max_ends[i]),
        )
        return F.aggregate(added_lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)

    return let(_running_max_end(spans), sum_lengths)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. ``spans`` must be sorted by start.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prefix = slice_utf32(encoded, max_ends[i], span["start"])
            return F.when(
                span["start"] >= max_ends[i], F.concat(prefix, replacement(span))
            )

        tail = slice_utf32(encoded, F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    rebuilt = let(
        encode_utf32(text),
        lambda encoded: let(
            _running_max_end(spans), lambda ends: rebuild_text(encoded, ends)
        ),
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element ``i`` is the maximum end offset of the first ``i`` spans."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)
