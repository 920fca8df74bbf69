"""Text spans, stored as arrays of structs with a zero-based ``start`` and an exclusive ``end``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.llm.expressions import bind, find_all, named_struct, prefix_scan

CONTEXT_CHARS = 40

_UTF32_BYTES = 4
_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def _encode_utf32(text: Column) -> Column:
    """Encode as fixed-width UTF-32 so that slicing does not scan the preceding characters."""
    return F.encode(text, "UTF-32")


def _slice_utf32(wide: Column, start: Column, end: Column) -> Column:
    part = F.substring(wide, start * _UTF32_BYTES + 1, (end - start) * _UTF32_BYTES)
    return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), part), "UTF-32")


def match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans.

    Each span has ``start`` and ``end`` offsets in code points, the matched ``value``, and a
    ``context`` of up to ``CONTEXT_CHARS`` characters on either side. The pattern must never
    match the empty string.
    """

    def locate_matches(matches: Column, gaps: Column, wide: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            before = _slice_utf32(
                wide, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
            )
            context = F.concat_ws(
                " ", before, _slice_utf32(wide, end, end + CONTEXT_CHARS)
            )
            return named_struct(start=start, end=end, value=matches[i], context=context)

        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda acc, length: acc + length), build_span
        )

    def to_spans(matches: Column) -> Column:
        inputs = F.when(
            F.size(matches) > 0,
            named_struct(gaps=F.split(text, pattern), wide=_encode_utf32(text)),
        )
        return bind(
            inputs, lambda inputs: locate_matches(matches, inputs.gaps, inputs.wide)
        )

    return bind(find_all(text, pattern), to_spans)


def format_spans(spans: Column) -> Column:
    """Format each span as ``kind:start:end``."""
    return F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )


def first_per_key(
    spans: Column, key: Callable[[Column], Column], order: Callable[[Column], Column]
) -> Column:
    """Sort and deduplicate spans by ``key``, keeping the first by ``order`` for each key."""

    def deduplicate(entries: Column) -> Column:
        return F.filter(
            entries, lambda entry, i: ~entry.key.eqNullSafe(F.get(entries, i - 1).key)
        )

    keyed = F.transform(
        spans, lambda span: named_struct(key=key(span), order=order(span), span=span)
    )
    return bind(F.sort_array(keyed), deduplicate)["span"]


def _sweep_spans(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Call ``func`` with the spans sorted by start and the running maximum of their ends.

    Only the longest span at each start is kept. Element ``i`` of the running maximum covers the
    first ``i`` spans, so it begins with 0.
    """

    def with_max_ends(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(F.array_prepend(sorted_spans["end"], 0), F.greatest)
        return bind(max_ends, lambda max_ends: func(sorted_spans, max_ends))

    return bind(
        first_per_key(spans, lambda span: span.start, lambda span: -span.end),
        with_max_ends,
    )


def covered_length(spans: Column) -> Column:
    """Count the positions covered by at least one span."""

    def sum_lengths(sorted_spans: Column, max_ends: Column) -> Column:
        added_lengths = F.transform(
            sorted_spans,
            lambda span, i: max_ends[i + 1] - F.greatest(span.start, max_ends[i]),
        )
        return F.aggregate(
            added_lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
        )

    return _sweep_spans(spans, sum_lengths)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and use the first's kind."""

    def replace_spans(wide: Column, sorted_spans: Column, max_ends: Column) -> Column:
        slice_text = partial(_slice_utf32, wide)
        parts = F.transform(
            sorted_spans,
            lambda span, i: F.when(
                span.start >= max_ends[i],
                F.format_string(
                    "%s[%s]", slice_text(max_ends[i], span.start), F.upper(span.kind)
                ),
            ),
        )
        return F.concat(
            F.array_join(parts, ""), slice_text(F.array_max(max_ends), F.length(text))
        )

    def apply_mask(sorted_spans: Column, max_ends: Column) -> Column:
        masked_text = bind(
            _encode_utf32(text),
            lambda wide: replace_spans(wide, sorted_spans, max_ends),
        )
        return F.when(F.size(sorted_spans) > 0, masked_text).otherwise(text)

    return _sweep_spans(spans, apply_mask)
