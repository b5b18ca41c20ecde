"""Station-name expressions built from a ``NameRules`` set."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewash.rules import NameRules, Rule


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(text: str) -> str:
    """``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_ident(name: str) -> str:
    """A column name as a quoted Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _sql_test(ref: str, rule: Rule) -> str:
    fn = "endswith" if rule.kind == "suffix" else "startswith"
    return f"{fn}({ref}, {sql_string(rule.literal)})"


def matches(c, rule: Rule) -> Column:
    """True where ``c`` ends (suffix) or starts (prefix) with the literal."""
    c = _col(c)
    return c.endswith(F.lit(rule.literal)) if rule.kind == "suffix" else c.startswith(F.lit(rule.literal))


def remove(c, rule: Rule) -> Column:
    """``c`` with the rule's literal removed once from its end or start."""
    c = _col(c)
    n = len(rule.literal)
    if rule.kind == "suffix":
        return F.substring(c, F.lit(1), F.length(c) - F.lit(n))
    return F.substring(c, F.lit(n + 1), F.length(c))


def ends_with_any(c, suffixes: Iterable[str]) -> Column:
    """True where ``c`` ends with one of ``suffixes``; NULL where ``c`` is NULL."""
    suffixes = list(suffixes)
    if isinstance(c, str) and suffixes:
        ref = sql_ident(c)
        return F.expr(" OR ".join(f"endswith({ref}, {sql_string(x)})" for x in suffixes))
    c = _col(c)
    conds = [c.endswith(F.lit(s)) for s in suffixes]
    if not conds:
        return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def any_first_pass_match(c, rules: NameRules) -> Column:
    """True where any first-pass rule matches ``c``."""
    if isinstance(c, str) and rules.first_pass:
        ref = sql_ident(c)
        return F.expr(" OR ".join(_sql_test(ref, r) for r in rules.first_pass))
    conds = [matches(c, r) for r in rules.first_pass]
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out


def first_affix_cut(c, rules: NameRules, longest_first: bool = False) -> Column:
    """How much the first matching first-pass rule removes from ``c``.

    A positive value is the length of a suffix to cut from the end, a
    negative one the length of a prefix to cut from the start, 0 means no
    rule matches.  Every branch yields an integer literal, which keeps the
    generated code small enough for the JVM to compile to native code.
    Given a column name, the chain is built as one SQL expression, which
    costs one call into the JVM instead of several per rule.
    """
    order = rules.first_pass_order(longest_first)
    if isinstance(c, str):
        if not order:
            return F.lit(0)
        ref = sql_ident(c)
        branches = " ".join(
            f"WHEN {_sql_test(ref, r)} THEN {len(r.literal) if r.kind == 'suffix' else -len(r.literal)}" for r in order
        )
        return F.expr(f"CASE {branches} ELSE 0 END")
    c = _col(c)
    out = None
    for r in order:
        v = F.lit(len(r.literal) if r.kind == "suffix" else -len(r.literal))
        out = F.when(matches(c, r), v) if out is None else out.when(matches(c, r), v)
    return F.lit(0) if out is None else out.otherwise(F.lit(0))


def apply_cut(c, cut) -> Column:
    """Cut ``cut`` characters from the end (positive) or start (negative) of ``c``."""
    c, cut = _col(c), _col(cut)
    return F.substring(c, F.lit(1) + F.greatest(-cut, F.lit(0)), F.length(c) - F.abs(cut))


def strip_first_affix(c, rules: NameRules, longest_first: bool = False) -> Column:
    """Apply the first matching first-pass rule once; unchanged if none matches.

    Literal suffix and prefix tests in rule order, no regex and no Python.
    """
    return apply_cut(c, first_affix_cut(c, rules, longest_first))


def first_affix_rule_no(c, rules: NameRules, longest_first: bool = False) -> Column:
    """``rule_no`` of the first-pass rule ``strip_first_affix`` applies; NULL if none."""
    order = rules.first_pass_order(longest_first)
    if isinstance(c, str) and order:
        ref = sql_ident(c)
        branches = " ".join(f"WHEN {_sql_test(ref, r)} THEN {int(r.rule_no)}" for r in order)
        return F.expr(f"CAST(CASE {branches} END AS INT)")
    c = _col(c)
    out = None
    for r in rules.first_pass_order(longest_first):
        lit = F.lit(r.rule_no)
        out = F.when(matches(c, r), lit) if out is None else out.when(matches(c, r), lit)
    return F.lit(None).cast("int") if out is None else out.otherwise(F.lit(None).cast("int"))


def strip_prefixes_once(c, prefixes: Iterable[str]) -> Column:
    """Remove the first listed prefix that ``c`` starts with, once."""
    c = _col(c)
    out = None
    for p in prefixes:
        r = Rule(0, "prefix", p, "second_pass")
        out = F.when(matches(c, r), remove(c, r)) if out is None else out.when(matches(c, r), remove(c, r))
    return c if out is None else out.otherwise(c)


def normalize_name(c, rules: NameRules, longest_first: bool = False) -> Column:
    """Full one-round normalization: first-pass rule, then the second-pass prefix."""
    return strip_prefixes_once(strip_first_affix(c, rules, longest_first), rules.second_pass_prefixes)
