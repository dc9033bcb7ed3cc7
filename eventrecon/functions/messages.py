"""Identifier extraction from free-text ``key=value`` log messages.

A message is split into tokens on runs of Unicode whitespace (the characters
Python's ``str.split()`` treats as whitespace: Java's Unicode ``\\s`` plus the
information separators U+001C to U+001F).  A token ``name=value`` is split at
its first ``=``; keys are exact and case-sensitive.  When a key repeats, the
last token wins, even if its value is empty.  A message without the key gives
null.

Instead of materialising the token array, each field is one regular expression
anchored at a token start, evaluated by ``regexp_extract_all`` in generated
code; the last match is the field's value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventrecon.config import ID_FIELDS, NA_WORDS

# One whitespace character in the token-splitting sense.
_SEP = r"\s\x1c-\x1f"

# Unsigned decimal text with an optional plus sign: the only key text that types.
_INTEGER_TEXT = r"^[+]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _token_pattern(name: str) -> str:
    # (?U): Unicode whitespace.  The look-behind anchors the key at a token start.
    return rf"(?U)(?<![^{_SEP}])\Q{name}=\E([^{_SEP}]*)"


def field_values(message: Column | str, name: str) -> Column:
    """All values of ``name=`` tokens in ``message``, in order."""
    return F.regexp_extract_all(_col(message), F.lit(_token_pattern(name)), F.lit(1))


def field_value(message: Column | str, name: str) -> Column:
    """Verbatim text after the first ``=`` of the last ``name=`` token, or null."""
    return F.try_element_at(field_values(message, name), F.lit(-1))


def with_id_fields(df, message: str = "message", fields=ID_FIELDS):
    """Append one verbatim text column per identifier field."""
    return df.withColumns({f: field_value(message, f) for f in fields})


def na_to_null(c: Column | str) -> Column:
    """Null for missing text: null, empty or an NA word."""
    c = _col(c)
    return F.when(~c.isin(*NA_WORDS), c)


def typed_key(raw: Column | str, key_type: str = "bigint") -> Column:
    """Exact integer key from verbatim text.

    Only an optional ``+`` followed by ASCII digits types; anything else
    (blank, NA words, ``7.0``, ``7,``, ``1e3``, quoted values) and values out of
    the type's range become null.  Leading zeros are allowed.
    """
    raw = _col(raw)
    return F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast(key_type))


def key_class(raw: Column | str) -> Column:
    """Quality class of a raw key token: absent, na, not_integer, non_positive or valid."""
    raw = _col(raw)
    typed = typed_key(raw)
    return (
        F.when(raw.isNull(), F.lit("absent"))
        .when(raw.isin(*NA_WORDS), F.lit("na"))
        .when(typed.isNull(), F.lit("not_integer"))
        .when(typed <= 0, F.lit("non_positive"))
        .otherwise(F.lit("valid"))
    )


def message_pattern(message: Column | str) -> Column:
    """The first line of a message without its values.

    A token with ``=`` keeps its key and the ``=``, any other with a digit becomes
    ``#``; tokens are joined by single spaces.  ``rt=5  try 3`` gives ``rt= try #``.
    """
    line = F.regexp_extract(_col(message), r"^[^\n\r]*", 0)
    tokens = F.filter(F.split(line, rf"(?U)[{_SEP}]+"), lambda x: x != "")
    key = lambda x: F.concat(F.substring_index(x, "=", 1), F.lit("="))
    return F.array_join(F.transform(tokens, lambda x: F.when(x.contains("="), key(x)).when(x.rlike("[0-9]"), "#").otherwise(x)), " ")
