"""Spark SQL expression builders for spans within a text. None requires a shuffle or is quadratic in the text length.

A span is a struct of ``start``, ``end`` and ``kind``. Positions are zero-based code point offsets; the end is exclusive.
"""

CONTEXT_CHARS = 40


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, /, **bindings: str) -> str:
    """Bind names in ``body`` to expressions that are evaluated once. A binding may reference earlier bindings."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(array_name: str, op_template: str) -> str:
    """Build an inclusive prefix scan over the array ``array_name`` using ``op_template``, such as ``{} + {}``.

    Each step doubles the number of elements that a result covers.
    """
    step_expr = op_template.format("own", "so_far[place - shiftleft(1, level)]")
    return f"""aggregate(sequence(0, int(log2(greatest(size({array_name}), 1)))), {array_name}, (so_far, level) ->
        transform(so_far, (own, place) -> if(place < shiftleft(1, level), own, {step_expr})))"""


def regex_match_spans(text: str, pattern: str, kind: str) -> str:
    """Extract the leftmost non-overlapping matches as spans, with their ``value`` and ``before`` and ``after`` context.

    Spark does not report match positions, so they are derived from the cumulative lengths of the matches and gaps.
    """
    spans_expr = let(
        f"""transform(found, (value, i) -> named_struct(
            'start', ends[i] - length(value), 'end', ends[i], 'kind', {literal(kind)}, 'value', value,
            'before', right(gaps[i], {CONTEXT_CHARS}), 'after', left(gaps[i + 1], {CONTEXT_CHARS})))""",
        gaps=f"split({text}, {literal(pattern)}, -1)",
        strides="transform(found, (value, i) -> length(gaps[i]) + length(value))",
        ends=prefix_scan("strides", "{} + {}"),
    )
    return let(
        f"if(size(found) = 0, array(), {spans_expr})",
        found=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def strip_span_fields(spans: str) -> str:
    """Keep only the ``start``, ``end`` and ``kind`` fields of ``spans``."""
    return f"transform({spans}, span -> named_struct('start', span.start, 'end', span.end, 'kind', span.kind))"


def with_outermost_spans(spans: str, body: str) -> str:
    """Bind ``outer`` in ``body`` to the sorted ``spans`` not contained in another, keeping the first of any duplicates."""
    return let(
        body,
        ordered=f"""array_sort({spans}, (one, other) ->
            if(one.start = other.start, other.end - one.end, one.start - other.start))""",
        span_ends="transform(ordered, span -> span.end)",
        reach=prefix_scan("span_ends", "greatest({}, {})"),
        outer="filter(ordered, (span, i) -> i = 0 OR span.end > reach[i - 1])",
    )


def redacted(text: str, spans: str) -> str:
    """Replace each span in ``text`` with a placeholder such as ``[EMAIL]``. Overlapping spans use that of the first."""
    # UTF-32 is fixed-width, so slicing needs no scan. Prepend a byte order mark so decoding preserves one in the text.
    gap_template = "decode(concat(X'0000FEFF', substring(wide, 4 * ({0}) + 1, 4 * ({1} - ({0})))), 'UTF-32')"
    previous_end = "if(i = 0, 0, outer[i - 1].end)"
    fragments = f"""transform(outer, (span, i) -> if(span.start < {previous_end}, '',
        concat({gap_template.format(previous_end, "span.start")}, '[', upper(span.kind), ']')))"""
    tail = f"substring({text}, element_at(outer, -1).end + 1)"
    redacted_expr = with_outermost_spans(
        spans,
        let(
            f"concat(array_join({fragments}, ''), {tail})",
            wide=f"encode({text}, 'UTF-32')",
        ),
    )
    return f"if(size({spans}) = 0, {text}, {redacted_expr})"
