"""Column functions shared by the reports.

Each takes and returns a ``Column`` and is built from Spark SQL built-ins,
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def before_first(text: Column | str, delimiter: str) -> Column:
    """Text before the first ``delimiter``; '' when it is absent."""
    t = _c(text)
    return F.when(F.instr(t, delimiter) == 0, F.lit("")).otherwise(F.substring_index(t, delimiter, 1))


def after_first(text: Column | str, delimiter: str) -> Column:
    """Text after the first ``delimiter``; the whole text when it is absent."""
    t = _c(text)
    pos = F.instr(t, delimiter)
    return F.when(pos == 0, t).otherwise(F.substr(t, pos + F.lit(len(delimiter))))


def kind_of(type_label: Column | str) -> Column:
    """Text before the first ':' of a BDM type label; '' when there is none."""
    return before_first(type_label, ":")


def system_of(connect_info: Column | str) -> Column:
    """Text after the first ':' of a connect string, or all of it."""
    return after_first(connect_info, ":")


def datatype_of(type_uri: Column | str) -> Column:
    """Text after the first '%2F' of a BDM field type, or all of it."""
    return after_first(type_uri, "%2F")


def split_pc_condition(condition: Column | str) -> tuple[Column, Column]:
    """(master, detail) of a PC join condition split at the first '='.

    Neither side is trimmed; without '=' master is '' and detail the text.
    """
    return before_first(condition, "="), after_first(condition, "=")


def split_bdm_condition(condition: Column | str) -> tuple[Column, Column]:
    """(master, details) of an encoded BDM join condition.

    Details is the text before the first '+'; master starts five characters
    after it, which skips an encoded ' = ' written as '+%3D+'.  Without '+',
    details is '' and master starts at the fifth character.
    """
    t = _c(condition)
    return F.substr(t, F.instr(t, "+") + F.lit(5)), before_first(t, "+")


def first_word(type_label: Column | str) -> Column:
    """Text before the first space, or the whole label if that is shorter than 2."""
    t = _c(type_label)
    w = F.substring_index(t, " ", 1)
    return F.when(F.length(w) < 2, t).otherwise(w)


def pair(a: Column | str, b: Column | str) -> Column:
    """'a->b', NULL when either side is NULL."""
    return F.concat(_c(a), F.lit("->"), _c(b))


def ordered_join(order: Column | str, value: Column | str, sep: str) -> Column:
    """Aggregate: the values joined by ``sep`` in ascending ``order``, then value.

    NULL values are skipped.  The list is per group (one transformation or
    one edge of one mapping), so it is bounded by a single document.
    """
    entries = F.collect_list(F.when(_c(value).isNotNull(), F.struct(_c(order).alias("o"), _c(value).alias("v"))))
    return F.array_join(F.transform(F.array_sort(entries), lambda e: e["v"]), sep)
