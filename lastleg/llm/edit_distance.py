"""Spark SQL expressions for bounded Levenshtein distance and string mismatch positions.

See Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and Damerau Edit Distances" (2003). Only a band around
the main diagonal of the distance matrix can hold values within the bound. The deltas between adjacent cells of that
band fit in two machine words, so advancing by one character takes a few bitwise operations.

The functions take and return SQL strings, so an expression of any size is sent to the JVM in a single call.
"""

from lastleg.llm.steps import sql_let

_MAX_BOUND = 30

# A position pair is packed into one long: the text position in the high bits, the reference position in the low bits.
_DOWN, _ACROSS = 2**32, 1


def banded_distance(left: str, right: str, max_edits: int) -> str:
    """Return the edit distance in code points, or `max_edits` + 1 if it exceeds the bound or either string is null."""
    if not 0 <= max_edits <= _MAX_BOUND:
        raise ValueError(f"the bound must be from 0 to {_MAX_BOUND}")

    def trim_and_split(text: str) -> str:
        return f"array_remove(split(substr({text}, _head + 1, length({text}) - _head - _tail), ''), '')"

    distance = sql_let(
        _scan_band("_down", "_across", max_edits),
        _shorter=f"least(length({left}), length({right}))",
        _head=_bounded_affix_length("left", left, right, "_shorter"),
        _tail=sql_let(
            _bounded_affix_length("right", left, right, "_most"),
            _most="_shorter - _head",
        ),
        _down=trim_and_split(left),
        _across=trim_and_split(right),
    )
    return f"if(abs(length({left}) - length({right})) <= {max_edits}, {distance}, {max_edits + 1})"


def mismatch_positions(text: str, reference: str, max_edits: int) -> str:
    """Return the positions in `reference` where `text` diverges from it, allowing up to `max_edits` edits to realign.

    The first position is the common prefix length. Two texts within `max_edits` edits share a position for any
    reference: if one diverges earlier than the other, their first edit is there and realigns it with the reference.
    """
    text_pos = f"int(_at div {_DOWN}) + 1"
    reference_pos = f"int(_at % {_DOWN}) + 1"
    suffixes = {
        "_own": f"substr({text}, {text_pos})",
        "_its": f"substr({reference}, {reference_pos})",
    }
    match_length = sql_let(common_affix_length("left", "_own", "_its"), **suffixes)
    chars_match = (
        f"substr({text}, {text_pos}, 1) = substr({reference}, {reference_pos}, 1)"
    )
    extend_match = (
        f"_at -> if({chars_match}, _at + {_DOWN + _ACROSS} * {match_length}, _at)"
    )
    successors = f"flatten(transform(_stops, _at -> array(_at + {_DOWN + _ACROSS}, _at + {_DOWN}, _at + {_ACROSS})))"
    mismatches = f"""aggregate(
        array_repeat(0, {max_edits}),
        transform(array(0L), {extend_match}),
        (_stops, _edit) -> array_union(_stops, transform(array_except({successors}, _stops), {extend_match})))"""
    return f"transform({mismatches}, _at -> int(_at % {_DOWN}))"


def common_affix_length(side: str, first: str, second: str) -> str:
    """Return the length of the common prefix (`side` is "left") or suffix (`side` is "right") of two strings."""
    return sql_let(
        _bounded_affix_length(side, first, second, "_most"),
        _most=f"least(length({first}), length({second}))",
    )


def _bounded_affix_length(side: str, first: str, second: str, limit: str) -> str:
    """Find the common prefix or suffix length, up to `limit`, by binary search."""
    candidate = "_known + shiftleft(1, _power)"
    return f"""aggregate(
        sequence(int(log2({limit} + 1D)), 0, -1),
        0,
        (_known, _power) -> if({candidate} <= {limit} AND {side}({first}, {candidate}) = {side}({second}, {candidate}), {candidate}, _known))"""


def _scan_band(row_chars: str, column_chars: str, max_edits: int) -> str:
    """Build the bit-parallel band scan. State bit t represents the cell t - max_edits rows below the main diagonal."""
    width = 2 * max_edits + 1
    last_diagonal = f"size({row_chars}) - size({column_chars})"
    band_mask = f"{2**width - 1}L"
    upper_band_mask = f"{2**max_edits - 1}L"
    match_bits = (
        f"if(get({row_chars}, _now.step + {bit - max_edits}) = _character, {1 << bit}L, 0L)"
        for bit in range(width)
    )
    next_state = sql_let(
        f"""named_struct(
            'step', _now.step + 1,
            'rising', (_unchanged & _now.rising) | ((shiftright(_unchanged, 1) | _grows) ^ {band_mask}),
            'falling', shiftright(_unchanged, 1) & _grows,
            'distance', _now.distance + 1 - getbit(_unchanged, {max_edits} + {last_diagonal}))""",
        _equal=" | ".join(match_bits),
        _unchanged=f"((((_equal & _now.rising) + _now.rising) ^ _now.rising) | _equal | _now.falling) & {band_mask}",
        _grows=f"_now.falling | ((_unchanged | _now.rising) ^ {band_mask})",
    )
    return f"""aggregate(
        {column_chars},
        named_struct('step', 0, 'rising', {band_mask} - {upper_band_mask}, 'falling', {upper_band_mask}, 'distance', abs({last_diagonal})),
        (_now, _character) -> if(_now.distance > {max_edits}, _now, {next_state}),
        _now -> _now.distance)"""
