"""Ordered station-name rules.

A rule set has three stages:

* ``first_pass``: suffix and prefix literals tried in ``rule_no`` order; the
  first one that matches is removed once, and no other first-pass rule runs.
* ``second_pass``: one leading literal removed once after the first pass.
* ``exclude``: suffix literals that mark service stations (testing, repair,
  vaccination); trips at such stations are not rides.

All matching is exact and case-sensitive; nothing is trimmed.  Rules are
plain data so that the start and end columns share one definition, and so
that a rule table can be edited without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ridewash.schema import NAME_RULES_SCHEMA, check_schema

# A rule table is configuration, not data: it is collected to the driver to
# build Column expressions.  This bound keeps that collection provably small.
MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    rule_no: int
    kind: str  # "suffix" or "prefix"
    literal: str
    stage: str  # "first_pass", "second_pass" or "exclude"


# The default rule set, in evaluation order: rule number, kind, literal, stage.
# Rules 1-27 strip one decoration, rule 28 strips a leading rack marker after
# that, and rules 29-32 mark service stations.
DEFAULT_RULE_ROWS: tuple[tuple[int, str, str, str], ...] = (
    (1, "suffix", "*", "first_pass"),
    (2, "suffix", " N", "first_pass"),
    (3, "suffix", " S", "first_pass"),
    (4, "suffix", " E", "first_pass"),
    (5, "suffix", " W", "first_pass"),
    (6, "suffix", " NW", "first_pass"),
    (7, "suffix", " SW", "first_pass"),
    (8, "suffix", " - W", "first_pass"),
    (9, "suffix", " - SE", "first_pass"),
    (10, "suffix", " - SW", "first_pass"),
    (11, "suffix", " - NW", "first_pass"),
    (12, "suffix", " - NE", "first_pass"),
    (13, "suffix", " - East", "first_pass"),
    (14, "suffix", " - West", "first_pass"),
    (15, "suffix", " - South", "first_pass"),
    (16, "suffix", " - North", "first_pass"),
    (17, "suffix", " - midblock", "first_pass"),
    (18, "suffix", " - midblock south", "first_pass"),
    (19, "suffix", " - south corner", "first_pass"),
    (20, "suffix", " - north corner", "first_pass"),
    (21, "suffix", " (NU)", "first_pass"),
    (22, "suffix", " (East)", "first_pass"),
    (23, "suffix", " (east)", "first_pass"),
    (24, "suffix", " (south)", "first_pass"),
    (25, "suffix", " (Temp)", "first_pass"),
    (26, "suffix", " (NEXT Apts)", "first_pass"),
    (27, "prefix", "City Rack - ", "first_pass"),
    (28, "prefix", "Public Rack - ", "second_pass"),
    (29, "suffix", "Vaccination Site", "exclude"),
    (30, "suffix", "REPAIR MOBILE STATION", "exclude"),
    (31, "suffix", " - TESTING", "exclude"),
    (32, "suffix", " - Test", "exclude"),
)

OUT_OF_STATION = "Out Of Station"


@dataclass(frozen=True)
class NameRules:
    """An ordered rule set split by stage."""

    rules: tuple[Rule, ...]

    def __post_init__(self) -> None:
        for r in self.rules:
            if r.kind not in ("suffix", "prefix"):
                raise ValueError(f"rule {r.rule_no}: unknown kind {r.kind!r}")
            if r.stage not in ("first_pass", "second_pass", "exclude"):
                raise ValueError(f"rule {r.rule_no}: unknown stage {r.stage!r}")
            if r.literal is None or r.literal == "":
                raise ValueError(f"rule {r.rule_no}: empty literal")
            if r.stage == "exclude" and r.kind != "suffix":
                raise ValueError(f"rule {r.rule_no}: exclude rules are suffixes")

    @classmethod
    def from_rows(cls, rows) -> "NameRules":
        rules = tuple(sorted((Rule(int(a), b, c, d) for a, b, c, d in rows), key=lambda r: r.rule_no))
        return cls(rules)

    @classmethod
    def default(cls) -> "NameRules":
        return cls.from_rows(DEFAULT_RULE_ROWS)

    @classmethod
    def from_dataframe(cls, df: DataFrame) -> "NameRules":
        """Collect a rule table after checking its schema and size."""
        df = check_schema(df, NAME_RULES_SCHEMA, "name_rules")
        rows = df.select("rule_no", "kind", "literal", "stage").limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"name_rules holds more than {MAX_RULES} rules")
        return cls.from_rows([tuple(r) for r in rows])

    def stage(self, stage: str) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.stage == stage)

    @property
    def first_pass(self) -> tuple[Rule, ...]:
        return self.stage("first_pass")

    @property
    def second_pass_prefixes(self) -> tuple[str, ...]:
        return tuple(r.literal for r in self.stage("second_pass"))

    @property
    def exclude_suffixes(self) -> tuple[str, ...]:
        return tuple(r.literal for r in self.stage("exclude"))

    def first_pass_order(self, longest_first: bool = False) -> tuple[Rule, ...]:
        """First-pass rules in the order they are tried.

        By default that is ``rule_no`` order.  With ``longest_first`` suffix
        rules are tried by descending literal length (ties by ``rule_no``)
        and prefix rules after all suffixes, in ``rule_no`` order.
        """
        rules = self.first_pass
        if not longest_first:
            return rules
        suffixes = sorted((r for r in rules if r.kind == "suffix"), key=lambda r: (-len(r.literal), r.rule_no))
        prefixes = [r for r in rules if r.kind == "prefix"]
        return tuple(suffixes) + tuple(prefixes)
