"""Compute regex match positions with built-in functions, as Spark only returns the matched text.

The matches and the gaps between them cover the whole text, so a prefix sum of their lengths gives
the positions. All positions are zero-based code point offsets.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    call_function,
    coalesce,
    concat_ws,
    floor,
    get,
    length,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)

from heritor.llm.frames import let


def compute_match_ends(gaps: Column, matches: Column) -> Column:
    """Return the end offset of each match in a text of alternating ``gaps`` and ``matches``."""
    lengths = zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
    return let(array_compact(lengths), _prefix_sums)


def interleave(gaps: Column, replacements: Column) -> Column:
    """Concatenate alternating ``gaps`` and ``replacements`` into one string."""
    return array_join(
        zip_with(gaps, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending to an array would be quadratic."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    last_step = floor(log2(size(values) + 1)).cast("int")
    return aggregate(sequence(lit(0), last_step), values, scan_step)
