"""Column expressions for line text: the tokenizer and the line tests.

Everything here is a plain Spark ``Column`` built from JVM-side functions, so it
stays inside whole-stage code generation and works on batch and streaming
frames alike.

Tokenizing rule
---------------
A line is cut at every single separator character.  The separators are the
six ASCII white-space characters below; no-break space (U+00A0), ideographic
space (U+3000) and control characters are *not* separators and stay inside
tokens.  Empty pieces between two separators, or before a leading separator,
are kept as the word ``""``.  Trailing empty pieces are removed, so a line made
only of separators has no tokens, while the empty line ``""`` has the one token
``""``.  Case, punctuation and Unicode form are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator characters: space, TAB, LF, VT, FF and CR.
SEPARATORS = " \t\n\x0b\f\r"
# The same set as a Java regular expression character class.
SEPARATOR_CLASS = "[ \\t\\n\\x0B\\f\\r]"
# A line is blank when it has no character above U+0020; this matches a
# character that makes a line not blank.
NON_BLANK_CHAR = "[^\\x00-\\x20]"
# Characters that look like spacing but do not separate tokens: no-break
# space, ideographic space and the C0 control characters U+0000 to U+001F.
NON_SEPARATOR_SPACE = "[\\x{00A0}\\x{3000}\\x00-\\x1F]"
# The line that the windowed count skips by default.
DEFAULT_EXCLUDED_LINE = "simple"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """Array of the tokens of ``text``; NULL text gives NULL (no tokens).

    Trailing separators are stripped first so that ``split`` yields no
    trailing empty pieces; a non-empty line that is all separators becomes
    the empty array.
    """
    t = _col(text)
    stripped = F.rtrim(t, F.lit(SEPARATORS))
    return F.when((stripped == "") & (t != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, SEPARATOR_CLASS)
    )


def is_not_blank(text: Column | str) -> Column:
    """True when ``text`` holds a character above U+0020; NULL for NULL text."""
    return _col(text).rlike(NON_BLANK_CHAR)


def is_blank(text: Column | str) -> Column:
    """True for non-NULL text with no character above U+0020 (``""`` included)."""
    t = _col(text)
    return t.isNotNull() & ~t.rlike(NON_BLANK_CHAR)


def is_not_line(text: Column | str, line: str = DEFAULT_EXCLUDED_LINE) -> Column:
    """True unless ``text`` equals ``line`` exactly; NULL text counts as different."""
    return ~_col(text).eqNullSafe(F.lit(line))


def has_non_separator_space(word: Column | str) -> Column:
    """True when a token holds a no-break or ideographic space or a control character."""
    return _col(word).rlike(NON_SEPARATOR_SPACE)


def code_points(text: Column | str) -> Column:
    """Length of ``text`` in Unicode code points (Spark's ``length`` counts code points)."""
    return F.length(_col(text))
