"""Grouped metrics against NumPy on random data (differential test)."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventcast.operators.metrics import error_summary

pairs = st.lists(st.tuples(st.integers(0, 30), st.floats(-5, 40, allow_nan=False)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(groups=st.dictionaries(st.sampled_from(["a", "b", "c"]), pairs, min_size=1))
def test_error_summary_matches_numpy(spark, groups):
    rows = [(g, float(a), float(p)) for g, vals in groups.items() for a, p in vals]
    got = {r["g"]: r for r in error_summary(spark.createDataFrame(rows, "g string, a double, p double"), ["g"], "a", "p").collect()}
    for g, vals in groups.items():
        a = np.array([v[0] for v in vals], dtype=float)
        p = np.array([v[1] for v in vals], dtype=float)
        r = got[g]
        assert r["n"] == len(a)
        assert r["mae"] == pytest.approx(np.abs(a - p).mean(), rel=1e-9, abs=1e-9)
        assert r["rmse"] == pytest.approx(np.sqrt(((a - p) ** 2).mean()), rel=1e-9, abs=1e-9)
        sst = ((a - a.mean()) ** 2).sum()
        if sst == 0:
            assert r["r2"] is None
        else:
            assert r["r2"] == pytest.approx(1 - ((a - p) ** 2).sum() / sst, rel=1e-6, abs=1e-6)
