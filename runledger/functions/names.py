"""Classifiers of experiment names.

Three classifiers read a name differently on purpose: ``management-pay-implementation-x`` has
type ``implementation`` (first substring), family ``management-pay`` (first prefix) and naming
pattern ``other``. All matching is case-sensitive and blanks count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runledger import config


def _first_match(name: Column, pairs, test) -> Column:
    out = None
    for needle, label in pairs:
        cond = test(name, needle)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def experiment_type(name: Column) -> Column:
    """First of the type words found anywhere in the name, else null."""
    return _first_match(
        name, [(t, t) for t in config.EXPERIMENT_TYPES], lambda n, s: n.contains(s)
    )


def experiment_family(name: Column) -> Column:
    """First family prefix the name starts with, else null."""
    return _first_match(
        name, [(p, p) for p in config.FAMILY_PREFIXES], lambda n, s: n.startswith(s)
    )


def naming_pattern(name: Column) -> Column:
    """Naming pattern label; a null or unmatched name is ``other``."""
    return _first_match(name, config.NAMING_PATTERNS, lambda n, s: n.contains(s)).otherwise(
        F.lit(config.OTHER_PATTERN)
    )


def is_excluded(name: Column, prefix: str = config.EXCLUDED_PREFIX) -> Column:
    """True when the name starts with the excluded prefix; a null name is not excluded."""
    return F.coalesce(name.startswith(prefix), F.lit(False))


def exclude_experiments(df, column: str = "experiment_name", prefix: str = config.EXCLUDED_PREFIX):
    """Rows whose experiment does not start with the excluded prefix; null names stay."""
    return df.where(~is_excluded(F.col(column), prefix))


def is_named(name: Column) -> Column:
    """The run names an experiment: neither null nor empty."""
    return F.coalesce(name != "", F.lit(False))


def display_date(name: Column, date: Column) -> Column:
    """First date-shaped substring of the name (not validated), else the row's date as text."""
    return F.coalesce(
        F.regexp_substr(name, F.lit(config.NAME_DATE_PATTERN)), F.date_format(date, "yyyy-MM-dd")
    )


def name_matches_date(name: Column, date: Column) -> Column:
    """The name carries its run date as yyyy-MM-dd or yyyyMMdd."""
    return name.contains(F.date_format(date, "yyyy-MM-dd")) | name.contains(
        F.date_format(date, "yyyyMMdd")
    )
