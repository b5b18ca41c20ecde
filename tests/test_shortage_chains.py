"""Chains of rides before shortages match a statement that compares rides by time alone."""

import pytest

from compare import assert_same_bag, duck, scale_dir
from ridewash.plans import planning


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_chains_match_their_statement(spark, scale):
    folder = scale_dir(scale)
    chains = planning.ride_chains_behind_shortages(spark, folder).cache()
    assert_same_bag(chains, duck(folder), planning.RIDE_CHAINS_BEHIND_SHORTAGES_SQL)
    if scale == "sf0.1":
        assert {len(r.chain) for r in chains.collect()} == {2, 3}
