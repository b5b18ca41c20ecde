"""Row filters and projections of the cleaning job.

All of them are narrow: a filter or a projection per row, no shuffle.
Chained, Catalyst collapses them into one scan-filter-project stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewash.functions import calendar as cal
from ridewash.functions import names as nm
from ridewash.rules import OUT_OF_STATION, NameRules


@dataclass(frozen=True)
class Endpoint:
    """The columns that locate one end of a trip."""

    name: str
    id: str
    lat: str
    lng: str


START = Endpoint("start_station_name", "start_station_id", "start_lat", "start_lng")
END = Endpoint("end_station_name", "end_station_id", "end_lat", "end_lng")
ENDPOINTS = (START, END)

# Raw column -> labelled copy in which NULL reads as the out-of-station label.
LABEL_COLUMNS = {
    "start_station_name": "start_station_name_1",
    "start_station_id": "start_station_id_1",
    "end_station_name": "end_station_name_1",
    "end_station_id": "end_station_id_1",
}
# Labelled name -> name after the first-pass rule.
FIRST_PASS_COLUMNS = {"start_station_name_1": "start_station_name_2", "end_station_name_1": "end_station_name_2"}
# First-pass name -> final name after the second-pass prefix.
SECOND_PASS_COLUMNS = {"start_station_name_2": "start_station_name_3", "end_station_name_2": "end_station_name_3"}
RAW_NAME_COLUMNS = ("start_station_name", "end_station_name")


# ---------------------------------------------------------------- predicates
# Exposed as Columns so that audits can count several of them in one pass.


def has_endpoint(end: Endpoint) -> Column:
    """The end has a name, an id, or both coordinates."""
    return (
        F.col(end.name).isNotNull()
        | F.col(end.id).isNotNull()
        | (F.col(end.lat).isNotNull() & F.col(end.lng).isNotNull())
    )


def endpoints_present(endpoints: Sequence[Endpoint] = ENDPOINTS) -> Column:
    out = F.lit(True)
    for e in endpoints:
        out = out & has_endpoint(e)
    return out


def category_kept(col: str = "rideable_type", value: str = "docked_bike") -> Column:
    """``col <> value``; NULL (so not kept) when ``col`` is NULL."""
    return F.col(col) != F.lit(value)


def names_kept(rules: NameRules, cols: Sequence[str] = RAW_NAME_COLUMNS, keep_unnamed: bool = False) -> Column:
    """No raw name ends in an exclude literal.

    A NULL name fails the test (``NULL NOT LIKE ...`` is not true) unless
    ``keep_unnamed`` is set, in which case only a non-NULL service name fails.
    """
    out = F.lit(True)
    for c in cols:
        ok = ~nm.ends_with_any(c, rules.exclude_suffixes)
        if keep_unnamed:
            ok = F.col(c).isNull() | ok
        out = out & ok
    return out


def duration_kept(duration: str | Column = "trip_duration_minutes", threshold: float = 1.0) -> Column:
    """``duration > threshold``; NULL durations are not kept."""
    return (F.col(duration) if isinstance(duration, str) else duration) > F.lit(Decimal(str(threshold)))


# ------------------------------------------------------------------- filters


def require_endpoints(df: DataFrame, endpoints: Sequence[Endpoint] = ENDPOINTS) -> DataFrame:
    """Keep trips with a reference point (name, id or both coordinates) at each end."""
    return df.filter(endpoints_present(endpoints))


def exclude_category(df: DataFrame, col: str = "rideable_type", value: str = "docked_bike") -> DataFrame:
    """Drop rows whose ``col`` equals ``value``; NULL rows are dropped too."""
    return df.filter(category_kept(col, value))


def exclude_non_service_trips(
    df: DataFrame, rules: NameRules, cols: Sequence[str] = RAW_NAME_COLUMNS, keep_unnamed: bool = False
) -> DataFrame:
    """Drop trips at testing, repair or vaccination stations (and, by default, unnamed ones)."""
    return df.filter(names_kept(rules, cols, keep_unnamed))


def drop_short_trips(df: DataFrame, col: str = "trip_duration_minutes", threshold: float = 1.0) -> DataFrame:
    """Keep trips longer than ``threshold`` minutes."""
    return df.filter(duration_kept(col, threshold))


# --------------------------------------------------------------- projections


def fill_missing_labels(
    df: DataFrame, mapping: Mapping[str, str] = LABEL_COLUMNS, label: str = OUT_OF_STATION
) -> DataFrame:
    """Append copies of the station columns with NULL replaced by ``label``."""
    return df.withColumns({dst: F.coalesce(F.col(src), F.lit(label)) for src, dst in mapping.items()})


def strip_first_affix(
    df: DataFrame, rules: NameRules, mapping: Mapping[str, str] = FIRST_PASS_COLUMNS, longest_first: bool = False
) -> DataFrame:
    """Append names with the first matching first-pass rule removed once.

    The rule match is computed into a temporary integer column first, so
    the matching chain is evaluated once per name and the final cut is a
    single ``substring``.
    """
    cuts = {f"_cut_{dst}": nm.first_affix_cut(src, rules, longest_first) for src, dst in mapping.items()}
    out = df.withColumns(cuts).withColumns(
        {dst: nm.apply_cut(src, F.col(f"_cut_{dst}")) for src, dst in mapping.items()}
    )
    return out.drop(*cuts)


def strip_prefix(df: DataFrame, rules: NameRules, mapping: Mapping[str, str] = SECOND_PASS_COLUMNS) -> DataFrame:
    """Append names with one leading second-pass prefix removed."""
    return df.withColumns({dst: nm.strip_prefixes_once(src, rules.second_pass_prefixes) for src, dst in mapping.items()})


def add_calendar_parts(df: DataFrame, start: str = "started_at", end: str = "ended_at") -> DataFrame:
    """Append weekday and month labels of the start and the hour of both ends."""
    return df.withColumns(
        {
            "day_of_week": cal.weekday_label(start),
            "month": cal.month_label(start),
            "start_hour": F.hour(F.col(start)),
            "end_hour": F.hour(F.col(end)),
        }
    )


def add_duration_minutes(
    df: DataFrame, start: str = "started_at", end: str = "ended_at", basis: str = "clock", out: str = "trip_duration_minutes"
) -> DataFrame:
    """Append the trip duration in minutes (see ``functions.calendar.duration_minutes``)."""
    return df.withColumn(out, cal.duration_minutes(start, end, basis))
