"""Text predicates and normalization."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)

_END_OF_LATIN_LETTERS = 0x2200


def _build_ascii_fold_map() -> dict[str, str]:
    """Map each uppercase or accented Latin letter to its lowercase ASCII base letter."""
    fold_map = {}
    for letter in map(chr, range(_END_OF_LATIN_LETTERS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base.isascii() and base.isalpha() and letter != base.lower():
            fold_map[letter] = base.lower()
    return fold_map


_ASCII_FOLD_MAP = _build_ascii_fold_map()


def fold_case_and_accents(text: Column | str) -> Column:
    """Lowercase Latin letters and strip their accents, whether precomposed or combining.

    An accent-insensitive collation is too broad: it also ignores invisible characters and character width.
    """
    stripped = regexp_replace(text, r"\p{M}", "")
    return translate(
        stripped, "".join(_ASCII_FOLD_MAP), "".join(_ASCII_FOLD_MAP.values())
    )


def fold_any_script(col_name: str) -> Column:
    """Fold case and accents like `fold_case_and_accents`, but for letters of any script."""
    fold_map = _build_accent_fold_map() | {"ς": "σ"}
    folded = translate(
        regexp_replace(lower(col_name), r"\p{M}", ""),
        "".join(fold_map),
        "".join(fold_map.values()),
    )
    return when(octet_length(col_name) == length(col_name), lower(col_name)).otherwise(
        folded
    )


@cache
def _build_accent_fold_map() -> dict[str, str]:
    """Map each accented letter to its base letter using NFD decomposition."""
    nfd = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in map(chr, range(0x10000))
        if letter.isalpha()
    }
    return {
        letter: base
        for letter, (base, *marks) in nfd.items()
        if marks and all(unicodedata.category(mark).startswith("M") for mark in marks)
    }


def is_not_blank(col_name: str) -> Column:
    """Check whether the column contains a non-space character. False for null; tabs do not count as spaces."""
    return expr(f"{col_name} IS NOT NULL AND trim({col_name}) != ''")


def blank_to_null(col_name: str) -> Column:
    """Replace blank values with null, leaving other values untrimmed."""
    return when(is_not_blank(col_name), col(col_name))
