"""SQL builders for finding, sorting and redacting text spans with built-in Spark functions.

A span has a ``kind``, a ``start`` and an exclusive ``end``, as zero-based code point offsets. Spans
are stored in an array column next to the text, and processing is near-linear in the text length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, expr, transform

from patronscope.functions.expressions import text_literal
from patronscope.llm.frames import FULL_TEXT_SQL

CONTEXT_CHARS = 40


def let_sql(body: str, **bindings: str) -> str:
    """Build SQL for ``body`` with each name bound to an expression that is evaluated only once."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(array_sql: str, combine_template: str) -> str:
    """Build SQL for an array's inclusive prefix scan, using a template such as ``{} + {}``.

    The stride doubles at each step, because appending one total at a time would be quadratic.
    """
    combined = combine_template.format("totals[place - shiftleft(1, step)]", "total")
    steps = "sequence(0, CAST(log2(greatest(size(numbers), 1)) AS INT))"
    scan_step = f"transform(totals, (total, place) -> IF(place < shiftleft(1, step), total, {combined}))"
    return let_sql(
        f"aggregate({steps}, numbers, (totals, step) -> {scan_step})", numbers=array_sql
    )


def find_matches_sql(text: str, pattern: str, prefilter: str = "true") -> str:
    """Build SQL for the leftmost, non-overlapping matches of a regex with no zero-length matches.

    Each match has ``start``, ``end`` and ``value``, plus up to 40 characters of context ``before``
    and ``after``, excluding other matches. ``prefilter`` is a cheap predicate that must hold for
    any text with a match. Spark has no function for match offsets, so they are computed from the
    cumulative lengths of the matches and the gaps between them.
    """
    pattern_sql = text_literal(pattern)
    lengths = "transform(found, (value, nth) -> length(gaps[nth]) + length(value))"
    matches = f"""transform({prefix_scan_sql(lengths, "{} + {}")}, (reached, nth) -> named_struct(
        'start', reached - length(found[nth]),
        'end', reached,
        'value', found[nth],
        'before', right(gaps[nth], {CONTEXT_CHARS}),
        'after', left(gaps[nth + 1], {CONTEXT_CHARS})))"""
    return let_sql(
        f"IF(size(found) = 0, array(), {let_sql(matches, gaps=f'split({text}, {pattern_sql})')})",
        found=f"IF({prefilter}, regexp_extract_all({text}, {pattern_sql}, 0), array())",
    )


def sort_spans_sql(spans: str, kinds: Sequence[str]) -> str:
    """Build SQL that sorts spans by start, then by the position of their kind in ``kinds``."""
    rank = f"array_position(array({', '.join(map(text_literal, kinds))}), span.kind)"
    return _sort_by_sql(spans, f"span.start, {rank}, span.end")


def drop_nested_spans_sql(spans: str, priority: str = "0") -> str:
    """Build SQL that drops spans contained in another span, unless they are marked ``certain``.

    For identical offsets, prefer the ``certain`` span, then the one with the higher ``priority``.
    """
    return let_sql(
        "filter(nested, (span, nth) -> span.certain OR nth = 0 OR span.end > reach[nth - 1])",
        nested=_sort_by_sql(
            spans, f"span.start, -span.end, NOT span.certain, -{priority}"
        ),
        reach=prefix_scan_sql(
            "transform(nested, span -> span.end)", "greatest({}, {})"
        ),
    )


def _sort_by_sql(spans: str, keys: str) -> str:
    keyed_spans = (
        f"transform({spans}, span -> named_struct('key', struct({keys}), 'span', span))"
    )
    return f"transform(sort_array({keyed_spans}), keyed -> keyed.span)"


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(df: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` with ``[KIND]``. Spans must be sorted by start.

    Overlapping spans are merged and use the first span's kind. Null texts and texts without
    spans are unchanged.
    """
    previous_end = "IF(nth = 0, 0, reach[nth - 1])"
    gap_text = f"array_join(slice(characters, {previous_end} + 1, span.start - {previous_end}), '')"
    parts = f"""transform(spans, (span, nth) ->
        IF(span.start < {previous_end}, '', concat({gap_text}, '[', upper(span.kind), ']')))"""
    redacted = let_sql(
        f"concat(array_join({parts}, ''), substring(whole, element_at(reach, -1) + 1))",
        whole=FULL_TEXT_SQL,
        # Slicing a string takes time linear in the start offset; slicing an array does not.
        characters="split(whole, '')",
        reach=prefix_scan_sql("transform(spans, span -> span.end)", "greatest({}, {})"),
    )
    return df.withColumn("text", expr(f"IF(size(spans) > 0, {redacted}, text)"))
