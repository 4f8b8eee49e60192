"""Text span operations as built-in Spark expressions. Offsets are 0-based code points, and ``end`` is exclusive."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from porchlight.llm.arrays import let, running_max, running_sum

_UTF32_MARK = b"\x00\x00\xfe\xff"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, or none for null text. The pattern must not match an empty string.

    Each match has ``start``, ``end``, ``text``, and the text ``before`` and ``after`` it up to the adjacent matches.
    Spark does not report match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = running_sum(
            F.transform(
                matches, lambda match, index: F.length(gaps[index]) + F.length(match)
            )
        )
        return F.transform(
            ends,
            lambda end, index: F.struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("text"),
                gaps[index].alias("before"),
                gaps[index + 1].alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty)


def search_with_prefilter(
    text: Column, searches: Sequence[tuple[str, Column]]
) -> Column:
    """Concatenate the result arrays of the searches, evaluating each only if its cheap prefilter regex matches."""
    prefilters = list(dict.fromkeys(pattern for pattern, _ in searches))

    def concat_results(has_match: Column) -> Column:
        return F.concat(
            *(
                F.when(has_match[prefilters.index(pattern)], matches).otherwise(
                    F.array()
                )
                for pattern, matches in searches
            )
        )

    return let(
        F.array(
            *(text.rlike(pattern) if pattern else F.lit(True) for pattern in prefilters)
        ),
        concat_results,
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with its ``kind``, e.g. ``[EMAIL]``. Overlapping spans merge and take the first one's kind."""

    def replace_spans(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        # UTF-32 is fixed-width, so a segment can be sliced by offset without scanning the text before it.
        def extract_gap(prev_index: Column, end: Column) -> Column:
            start = F.coalesce(F.get(max_ends, prev_index), F.lit(0))
            segment = F.concat(
                F.lit(_UTF32_MARK), F.substring(utf32, 4 * start + 1, 4 * (end - start))
            )
            return F.when(start <= end, F.decode(segment, "UTF-32"))

        def render_gap_and_tag(span: Column, index: Column) -> Column:
            return F.concat(
                extract_gap(index - 1, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )

        # Use the UTF-32 length, because the length of the original text is too small if it contains invalid UTF-8.
        suffix = extract_gap(F.size(sorted_spans) - 1, F.shiftright(F.length(utf32), 2))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_gap_and_tag), ""), suffix
        )

    def redact_sorted(utf32: Column, sorted_spans: Column) -> Column:
        return let(
            running_max(sorted_spans["end"]),
            lambda max_ends: replace_spans(utf32, sorted_spans, max_ends),
        )

    sortable_spans = F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("start", "end", "kind"))
        ),
    )
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            F.sort_array(sortable_spans),
            lambda sorted_spans: redact_sorted(utf32, sorted_spans),
        ),
    )
