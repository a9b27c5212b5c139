"""Tokenisers as native column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE_RUN = "[ \\t\\n\\r\\f\\x0B]+"
SPACE_OR_TAB_RUN = "[ \\t]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(line: Column | str) -> Column:
    """Non-empty pieces of ``line`` between runs of ASCII white space."""
    return F.filter(F.split(_col(line), WHITESPACE_RUN), lambda t: t != "")


def space_tab_tokens(line: Column | str) -> Column:
    """Non-empty pieces of ``line`` between runs of spaces and tabs."""
    return F.filter(F.split(_col(line), SPACE_OR_TAB_RUN), lambda t: t != "")


def space_tokens(line: Column | str) -> Column:
    """Non-empty pieces of ``line`` split at single spaces; tabs stay inside tokens."""
    return F.filter(F.split(_col(line), " "), lambda t: t != "")
