"""Extract hashtags from status entities or text, and normalize them."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract_all,
)

# Unless the pattern contains a literal supplementary character (here U+20000), Java's lookbehind
# checks only half of a surrogate pair.
_WORD_CHARACTER = r"[\p{L}\p{M}\p{Nd}_𠀀]"
_HASHTAG_PATTERN = (
    rf"#(?<!{_WORD_CHARACTER}#)([\p{{M}}\p{{Nd}}_]*+\p{{L}}{_WORD_CHARACTER}*)"
)


def entity_hashtags() -> Column:
    """Return the text of a status's hashtag entities in order, keeping duplicates and nulls."""
    return col("entities.hashtags.text")


def distinct_hashtags() -> Column:
    """Return the distinct non-null hashtags of a status, or an empty array if it has none."""
    return coalesce(array_except(entity_hashtags(), array(lit(None))), array())


def extract_hashtags(text: Column | str = "text") -> Column:
    """Extract the distinct hashtags from ``text``, without the leading ``#``.

    A hashtag is a sequence of letters, marks, digits and underscores after a ``#`` that is not
    itself preceded by such a character. It must contain at least one letter.
    """
    matches = regexp_extract_all(text, lit(_HASHTAG_PATTERN))
    return coalesce(array_distinct(matches), array())


def normalize_hashtags(hashtags: Column | str) -> Column:
    """NFKC-normalize and lowercase each element of a ``distinct_hashtags`` array."""

    # Spark has no Unicode normalization. Defining the UDF locally makes it pickle by value, so
    # executors do not need this package installed.
    @arrow_udf("array<string>")
    def normalize(hashtag_lists: pa.Array) -> pa.Array:
        encoded = hashtag_lists.values.dictionary_encode()
        keys = [
            unicodedata.normalize("NFKC", s).lower()
            for s in encoded.dictionary.to_pylist()
        ]
        flat_keys = pa.array(keys, pa.string()).take(encoded.indices)
        return pa.ListArray.from_arrays(hashtag_lists.offsets, flat_keys)

    return normalize(hashtags)
