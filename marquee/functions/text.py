"""Column expressions for measuring and normalizing Unicode text."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    encode,
    lit,
    octet_length,
    pandas_udf,
    regexp_replace,
    shiftright,
    size,
    split,
    transform,
    trim,
    when,
)


def utf16_length(text: Column | str) -> Column:
    """Count UTF-16 code units, as ``NVARCHAR(n)`` does. Most emoji count as two."""
    return shiftright(octet_length(encode(text, "UTF-16BE")), 1)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text and normalize it to Unicode NFC, for which Spark has no built-in function."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: unicodedata.normalize("NFC", t.lower()), na_action="ignore"
        )

    return normalize(text)


def normalize_for_matching(text: Column | str) -> Column:
    """Normalize and trim text, collapsing runs of spaces, tabs and line breaks to one space."""
    return trim(regexp_replace(normalize_text(text), r"[ \t\r\n]+", " "))


def parse_genres(genre_text: Column | str) -> Column:
    """Parse comma-separated text into distinct, normalized genres, or ``['unknown']`` if none."""
    tokens = transform(
        split(normalize_text(genre_text), ","), lambda token: trim(token)
    )
    genres = array_distinct(array_remove(tokens, ""))
    return when(size(genres) > 0, genres).otherwise(lit(["unknown"]))
