"""Spark SQL expressions for text spans, represented as arrays of zero-based, end-exclusive ``start, end`` offsets.

Each expression is evaluated per row and runs in roughly linear time in the text length, regardless of the span count.
"""

from tapehouse.functions import quoted


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings that are each evaluated once. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build an inclusive prefix scan over a non-empty array, using recursive doubling.

    ``combine_template`` combines the current element, ``own``, with an earlier partial result, ``{}``.
    """
    step = "shiftleft(1, power)"
    return (
        f"aggregate(sequence(0, cast(log2(size({array_expr})) AS int)), {array_expr}, (totals, power) -> "
        f"transform(totals, (own, at) -> if(at < {step}, own, {combine_template.format(f'totals[at - {step}]')})))"
    )


def regex_match_spans(text: str, pattern: str, length_func: str = "length") -> str:
    """Build an expression that returns ``start, end, found`` for the leftmost non-overlapping matches of ``pattern``.

    The pattern must not match the empty string. Offsets are in code points if ``length_func`` is ``length``, and in
    bytes if it is ``octet_length``.
    """
    spans_expr = let(
        f"transform(hits, (hit, i) -> named_struct('start', ends[i] - {length_func}(hit), 'end', ends[i], 'found', hit))",
        gaps=f"split({text}, {quoted(pattern)}, -1)",
        strides=f"transform(hits, (hit, i) -> {length_func}(gaps[i]) + {length_func}(hit))",
        ends=_prefix_scan("strides", "own + {}"),
    )
    matches_expr = f"regexp_extract_all(coalesce({text}, ''), {quoted(pattern)}, 0)"
    return let(f"if(size(hits) = 0, array(), {spans_expr})", hits=matches_expr)


def replace_spans(text: str, byte_spans: str, replacement: str) -> str:
    """Build an expression that replaces the ``byte_spans`` of ``text`` with ``replacement``.

    Spans must be sorted by start. Overlapping or adjacent spans are merged and replaced once.
    """
    gap_expr = "cast(substring(bytes, covered + 1, cut.start - covered) AS string)"
    segment_expr = let(
        f"if(i > 0 AND cut.start <= covered, '', concat({gap_expr}, {quoted(replacement)}))",
        covered="coalesce(get(reach, i - 1), 0)",
    )
    tail_expr = "cast(substring(bytes, element_at(reach, -1) + 1) AS string)"
    replaced_expr = let(
        f"concat_ws('', transform(cuts, (cut, i) -> {segment_expr}), {tail_expr})",
        bytes=f"cast({text} AS binary)",
        ends="transform(cuts, cut -> cut.end)",
        reach=_prefix_scan("ends", "greatest(own, {})"),
    )
    return let(f"if(size(cuts) = 0, {text}, {replaced_expr})", cuts=byte_spans)
