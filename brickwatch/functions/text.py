"""Normalization of manually entered text."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    initcap,
    lit,
    regexp_replace,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim removes only spaces.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Capitalized words separated only by spaces, digits and punctuation, with no padding.
_NORMALIZED_ASCII_NAME_PATTERN = (
    r"\A[A-Z][a-z]*+(?:[ -@]++(?:[A-Z][a-z]*+)?+)*+(?<! )\z"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def has_content(text: Column) -> Column:
    """Check whether ``text`` contains a non-whitespace character."""
    return text.rlike(r"(?U)\S")


def blank_to_null(text: Column) -> Column:
    """Replace empty or whitespace-only strings with null."""
    return when(has_content(text), text)


def title_case(text: Column) -> Column:
    """Capitalize every run of letters: ``o'vel a-b 3rd`` becomes ``O'Vel A-B 3Rd``.

    ``initcap`` treats only spaces as word boundaries, so a temporary space is inserted before
    each run and removed afterwards.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    return regexp_replace(initcap(spaced), r" (?=\p{L})", "")


def standard_name(text: Column) -> Column:
    """Strip and title-case ``text``, with a fast path since most names are already normalized."""
    return when(text.rlike(_NORMALIZED_ASCII_NAME_PATTERN), text).otherwise(
        title_case(strip(text))
    )


def label_by_keywords(
    text: Column, keywords_by_label: Mapping[str, Sequence[str]]
) -> Column:
    """Return the first label with a keyword found in ``text``, falling back to ``text``."""
    labels = [
        when(text.rlike("|".join(map(re.escape, keywords))), label)
        for label, keywords in keywords_by_label.items()
    ]
    return coalesce(*labels, text)


def label_by_position(position: Column, labels: Sequence[str]) -> Column:
    """Return the label at the 1-based ``position``."""
    return get(lit(list(labels)), position - 1)
