"""Helpers for text spans, represented as zero-based, half-open ``[start, end)`` intervals."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    get,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from dealcast.llm.corpus import evaluate_once

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def _zip_spans(starts: Column, ends: Column) -> Column:
    return arrays_zip(starts, ends).cast(SPANS_TYPE)


def merge_spans(spans: Column) -> Column:
    """Sort ``spans`` and merge overlapping or adjacent ones.

    Starts and ends are sorted independently; a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]

        def is_gap_before(index: Column) -> Column:
            return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

        return _zip_spans(
            F.filter(starts, lambda _, index: is_gap_before(index)),
            F.filter(ends, lambda _, index: is_gap_before(index + 1)),
        )

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return evaluate_once(
        struct(starts.alias("starts"), ends.alias("ends")), merge_sorted_bounds
    )


def merge_span_arrays(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """NumPy equivalent of ``merge_spans``, for use inside a task."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must already be merged."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda total, span: total + span.end - span.start)


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which must be merged byte ranges."""

    def concat_gaps(content: Column) -> Column:
        gaps = _zip_spans(
            concat(array(lit(0)), spans["end"]),
            concat(spans["start"], array(length(content))),
        )
        parts = transform(
            gaps, lambda gap: content.substr(gap.start + 1, gap.end - gap.start)
        )
        # Casts between binary and string do not validate UTF-8, so partial characters are preserved.
        return array_join(parts.cast("array<string>"), "").cast("binary")

    return evaluate_once(text.cast("binary"), concat_gaps)
