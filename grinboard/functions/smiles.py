"""Count smile markers in text. Null text has a count of zero."""

from collections.abc import Sequence
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import contains, lit, octet_length, replace, when

# The emoticon counted by the hourly ranking.
EMOTICON = ":)"

# The emoji counted by the sliding ranking: U+1F600, U+1F605, U+1F606, U+1F607, U+1F60E, U+1F642
# and U+1F6C1. The last is the bathtub emoji, included for consistency with previously
# published rankings.
SMILE_EMOJI = ("😀", "😅", "😆", "😇", "😎", "🙂", "🛁")

ALL_SMILES = (EMOTICON, *SMILE_EMOJI)


def count_occurrences(marker: Column, text: Column | str = "text") -> Column:
    """Count literal, non-overlapping occurrences of the non-empty ``marker`` in ``text``."""
    removed_bytes = octet_length(text) - octet_length(replace(text, marker, lit("")))
    count = (removed_bytes / octet_length(marker)).cast("long")
    return when(contains(text, marker), count).otherwise(0)


def count_markers(markers: Sequence[str], text: Column | str = "text") -> Column:
    """Sum the occurrences of all ``markers``, counting each marker independently."""
    return reduce(
        add,
        (count_occurrences(lit(marker), text) for marker in _validate_markers(markers)),
    )


def contains_any(terms: Sequence[str], text: Column | str = "text") -> Column:
    """Check whether ``text`` contains any of the literal ``terms``. Supports predicate pushdown."""
    return reduce(or_, (contains(text, lit(term)) for term in _validate_markers(terms)))


def emoticon_count(text: Column | str = "text") -> Column:
    """Count occurrences of ``:)`` in ``text``."""
    return count_markers([EMOTICON], text)


def emoji_count(text: Column | str = "text") -> Column:
    """Count smile emoji in ``text``, including those inside zero-width joiner sequences."""
    return count_markers(SMILE_EMOJI, text)


def _validate_markers(markers: Sequence[str]) -> list[str]:
    if isinstance(markers, str) or not markers or not all(markers):
        raise ValueError(f"expected a list of non-empty strings, got {markers!r}")
    return list(dict.fromkeys(markers))
