"""Name normalization against a plain statement of the rules, on generated names."""

import random

from pyspark.sql import functions as F

from ridewash.functions import names as nm
from ridewash.rules import NameRules

RULES = NameRules.default()
# Fragments that combine into decorated names, including near misses
# (wrong case, missing space, trailing newline).
FRAGMENTS = [
    "Oak",
    "Elm St",
    " N",
    " NE",
    " - SW",
    " SW",
    "*",
    " (Temp)",
    " (south)",
    " (South)",
    " - midblock",
    " - midblock south",
    "City Rack - ",
    "Public Rack - ",
    " - Test",
    "\n",
    " ",
    "-",
    "N",
]


def plain_normalize(name: str, rules: NameRules, longest_first: bool = False) -> tuple[str, str, int | None]:
    rule_no = None
    out = name
    for r in rules.first_pass_order(longest_first):
        if r.kind == "suffix" and name.endswith(r.literal):
            out, rule_no = name[: len(name) - len(r.literal)], r.rule_no
            break
        if r.kind == "prefix" and name.startswith(r.literal):
            out, rule_no = name[len(r.literal):], r.rule_no
            break
    third = out
    for p in rules.second_pass_prefixes:
        if out.startswith(p):
            third = out[len(p):]
            break
    return out, third, rule_no


def test_generated_names_match_plain_rules(spark):
    rnd = random.Random(17)
    names = {"".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(1, 4))) for _ in range(600)}
    names |= {"", "Ünïcødé St *", "Šárka (Temp)"}
    df = spark.createDataFrame([(n,) for n in sorted(names)], "raw string")
    for longest in (False, True):
        n2 = nm.strip_first_affix("raw", RULES, longest)
        got = df.select(
            "raw",
            n2.alias("n2"),
            nm.strip_prefixes_once(n2, RULES.second_pass_prefixes).alias("n3"),
            nm.first_affix_rule_no("raw", RULES, longest).alias("rule"),
        ).collect()
        for r in got:
            assert (r.n2, r.n3, r.rule) == plain_normalize(r.raw, RULES, longest), r.raw


def test_operator_and_expression_agree(spark):
    from ridewash.operators import clean as op

    rnd = random.Random(23)
    names = sorted({"".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(1, 4))) for _ in range(200)})
    df = spark.createDataFrame([(n, n) for n in names], "start_station_name_1 string, end_station_name_1 string")
    out = op.strip_first_affix(df, RULES).select(
        "start_station_name_1", "start_station_name_2", nm.strip_first_affix(F.col("start_station_name_1"), RULES).alias("x")
    )
    assert out.filter(F.col("start_station_name_2") != F.col("x")).count() == 0
