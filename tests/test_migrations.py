"""Tier migrations equal a count over consecutive versions of the customer history."""

from __future__ import annotations

from collections import Counter

from ledgerline.plans import versions
from ledgerline.plans.commerce import Commerce
from tests.conftest import feed_root


def test_tier_migrations_match_history(spark):
    c = Commerce(spark, feed_root("sf0.01"))
    hist = sorted(
        (r["customer_id"], r["version"], r["customer_tier"]) for r in versions.customer_history_scd2(c).collect()
    )
    moves, movers = Counter(), {}
    for (cid, v, tier), (cid2, v2, tier2) in zip(hist, hist[1:]):
        if cid == cid2 and v2 == v + 1 and tier != tier2:
            moves[(tier, tier2)] += 1
            movers.setdefault((tier, tier2), set()).add(cid)
    got = {(r["from_tier"], r["to_tier"]): (r["customers"], r["transitions"]) for r in versions.tier_migrations(c).collect()}
    assert got == {k: (len(movers[k]), n) for k, n in moves.items()}
    assert got
