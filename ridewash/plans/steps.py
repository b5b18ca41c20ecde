"""The cleaning steps chained: raw trips in, the cleaned 27-column table out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewash.functions import calendar as cal
from ridewash.operators import clean as op
from ridewash.rules import NameRules
from ridewash.schema import CLEAN_EXTRA_SCHEMA


@dataclass(frozen=True)
class CleanOptions:
    """Options of the cleaning job; the defaults give the standard table.

    * ``keep_unnamed``: keep trips with a NULL station name (they read
      ``Out Of Station``); by default the station-name test drops them.
    * ``longest_first``: try longer suffix rules before shorter ones.
    * ``basis``: ``"clock"`` (time of day only) or ``"elapsed"`` duration.
    * ``min_minutes``: trips must last longer than this.
    """

    keep_unnamed: bool = False
    longest_first: bool = False
    basis: str = "clock"
    min_minutes: float = 1.0


def clean_trips(df: DataFrame, rules: NameRules, options: CleanOptions = CleanOptions()) -> DataFrame:
    """Run every cleaning step and return the input columns plus 13 derived ones.

    The steps are narrow, so Catalyst runs them as one stage: scan, filter, project, without a
    shuffle or Python code.  Extra input columns (such as ``file_id``) pass through after the trip
    attributes.
    """
    derived = CLEAN_EXTRA_SCHEMA.fieldNames()
    return (
        df.filter(pre_duration_kept(rules, options))
        .transform(op.fill_missing_labels)
        .transform(op.strip_first_affix, rules, longest_first=options.longest_first)
        .transform(op.strip_prefix, rules)
        .transform(op.add_calendar_parts)
        .transform(op.add_duration_minutes, basis=options.basis)
        .transform(op.drop_short_trips, threshold=options.min_minutes)
        .select(*[c for c in df.columns if c not in derived], *derived)
    )


def pre_duration_kept(rules: NameRules, options: CleanOptions = CleanOptions()) -> Column:
    """Row predicate of every cleaning filter that precedes the duration test."""
    return op.endpoints_present() & op.category_kept() & op.names_kept(rules, keep_unnamed=options.keep_unnamed)


def raw_duration(options: CleanOptions = CleanOptions()) -> Column:
    """The cleaning job's duration expression over raw columns."""
    return cal.duration_minutes("started_at", "ended_at", options.basis)


def kept(rules: NameRules, options: CleanOptions = CleanOptions()) -> Column:
    """Row predicate: True exactly for raw rows that ``clean_trips`` keeps.

    NULL-safe: the result is never NULL, so it can be negated.
    """
    long_enough = op.duration_kept(raw_duration(options), options.min_minutes)
    return F.coalesce(pre_duration_kept(rules, options) & long_enough, F.lit(False))
