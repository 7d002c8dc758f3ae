"""Column expressions shared by the jobs: item labels, token splits, sorted sets.

All are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_label(group: Column | str, color: Column | str) -> Column:
    """``group + " " + color`` as exact text; null when either part is null.

    ``concat`` (not ``concat_ws``) keeps the null: a line without a colour or
    group has no label rather than a truncated one.
    """
    return F.concat(_col(group), F.lit(" "), _col(color))


def sorted_set(values: Column | str) -> Column:
    """Distinct values of an aggregated column, sorted by code point."""
    return F.array_sort(F.collect_set(_col(values)))


def split_on_space(text: Column | str) -> Column:
    """Split at every U+0020 and nowhere else; empty tokens are kept.

    The pattern is a literal space, so tabs, newlines and other whitespace
    stay inside tokens, and ``limit=-1`` keeps trailing empty tokens.
    """
    return F.split(_col(text), " ", -1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
