"""Column expressions for tokenization, language codes and text hashing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    split,
    substring_index,
    transform,
    unhex,
    when,
)


def text_digest(text: Column | str = "text") -> Column:
    """Return the SHA-256 digest of the full text, for use as a compact grouping or join key."""
    return unhex(sha2(text, 256))


def language_code(lang: Column | str = "lang") -> Column:
    """Return the lowercase language code without its region, or ``und`` if it is missing."""
    code = lower(substring_index(lang, "-", 1))
    return when(code != "", code).otherwise("und")


def words(text: Column | str = "text") -> Column:
    """Tokenize ``text`` into lowercase sequences of Unicode letters."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda word: lower(word)
    )


def remove_matching_tokens(pattern: str, text: Column | str = "text") -> Column:
    """Remove whitespace-delimited tokens that contain a match for the regex ``pattern``."""
    tokens = split(text, r"(?U)\s+")
    return array_join(F.filter(tokens, lambda token: ~token.rlike(pattern)), " ")
