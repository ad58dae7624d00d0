"""Every query that has reference SQL returns exactly the SQL's rows."""

import pytest

from compare import data_dir, diff
from wayline import run
from wayline.plans import activity, catalog, coverage, flags, identity, nightly, quality, reports, states, telemetry, tiles, timeline, words

PAIRS = {}
for _mod in (activity, catalog, coverage, flags, identity, nightly, quality, reports, states, telemetry, tiles, timeline, words):
    for _k in dir(_mod):
        if _k.endswith("_SQL") and not _k.endswith("CTES_SQL"):
            PAIRS[_k[:-4].lower()] = (getattr(run, _k[:-4].lower()), getattr(_mod, _k))


@pytest.mark.parametrize("name", sorted(PAIRS))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, sf):
    fn, sql = PAIRS[name]
    folder = data_dir(sf)
    assert diff(fn(spark, folder), sql, folder) is None
