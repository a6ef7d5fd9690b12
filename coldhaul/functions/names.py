"""Normalisation of manually entered business names for matching."""

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lower,
    octet_length,
    regexp_replace,
    translate,
    when,
)

# The highest code point that decomposes into an ASCII letter or digit.
_LAST_ACCENTED = 0x212B


def plain_name(name: Column) -> Column:
    """Lowercase the name, strip accents and remove all characters except a-z and 0-9."""
    accented_chars, base_chars = _accent_table()
    is_ascii = length(name) == octet_length(name)
    unaccented = when(is_ascii, name).otherwise(
        translate(name, accented_chars, base_chars)
    )
    return lower(regexp_replace(unaccented, "[^A-Za-z0-9]+", ""))


@cache
def _accent_table() -> tuple[str, str]:
    """Map precomposed characters to base letters, since Spark has no Unicode normalisation."""
    base_by_char = {
        character: re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", character))
        for character in map(chr, range(0x80, _LAST_ACCENTED + 1))
    }
    return "".join(
        character for character, base in base_by_char.items() if base
    ), "".join(base_by_char.values())
