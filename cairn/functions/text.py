"""Tokenisers for titles and sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.codes import col_of, trim_controls

# The title delimiters, each a single character: space, tab, newline and , ; . ? ! - : @ [ ] ( ) { } _ * /
TITLE_DELIMITERS = " \t\n,;.?!-:@[](){}_*/"

# Sentence separators, any run of: space, tab, newline, carriage return, form feed,
# vertical tab, digits 0-9 and ~ ` ! @ # $ % ^ & * ( ) + = _ : ; ' " , . < > ? / \ [ ] { }
# The hyphen is a word character.
SENTENCE_SEPARATORS = " \t\n\r\f\x0b0123456789~`!@#$%^&*()+=_:;'\",.<>?/\\[]{}"


def char_class(chars: str) -> str:
    """A Java regex character class matching exactly the given characters."""
    out = []
    for ch in chars:
        if ch.isalnum():
            out.append(ch)
        else:
            out.append("\\x{%04X}" % ord(ch))
    return "[" + "".join(out) + "]"


def delimiter_token_array(text, delimiters: str = TITLE_DELIMITERS) -> Column:
    """Lower-cased, control-trimmed, non-empty pieces of ``text`` split at any delimiter."""
    pieces = F.split(col_of(text), char_class(delimiters), -1)
    cleaned = F.transform(pieces, lambda t: trim_controls(F.lower(t)))
    return F.filter(cleaned, lambda t: t != "")


def sentence_token_array(text, separators: str = SENTENCE_SEPARATORS) -> Column:
    """Case-preserving words of ``text``: pieces between runs of separators, empties dropped."""
    pieces = F.split(col_of(text), char_class(separators) + "+", -1)
    return F.filter(pieces, lambda t: t != "")


def normalised_stop_word(word) -> Column:
    """A stop-list entry as compared with tokens: trimmed of U+0000-U+0020 and lower-cased."""
    return F.lower(trim_controls(word))
