"""Text column expressions, all built-in and JVM-side.

Narratives are split on runs of the six ASCII white-space characters (space,
tab, line feed, carriage return, form feed and vertical tab). Everything else,
including no-break and zero-width spaces, stays inside a token, and case is
kept, so the word tokens line up exactly with the classifier's vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one or more ASCII white-space characters:
# space, tab, LF, CR, FF and VT.
ASCII_WS_RUN = "[ \\t\\n\\r\\f\\x0B]+"

# The same class for Python's ``re`` module.
ASCII_WS_RUN_PY = r"[ \t\n\r\f\v]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Array of maximal runs of non-white-space characters; NULL text gives NULL."""
    return F.filter(F.split(_col(text), ASCII_WS_RUN), lambda t: F.length(t) > 0)


def is_blank(text: Column | str) -> Column:
    """True when the text is empty or only ASCII white space (NULL for NULL text)."""
    return F.regexp_like(_col(text), F.lit("^[ \\t\\n\\r\\f\\x0B]*\\z"))


def normalized_text(text: Column | str) -> Column:
    """Lower-cased text with each white-space run collapsed to one space, trimmed."""
    collapsed = F.regexp_replace(F.lower(_col(text)), ASCII_WS_RUN, " ")
    return F.trim(collapsed)


def trim_ascii_ws(text: Column | str) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(_col(text), "^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+\\z", "")
