"""Window sums against pandas rolling sums on random series (differential test)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from eventcast.functions.windows import by_unit, forward_sum, lagged_trailing_sum, trailing_sum


@settings(max_examples=15, deadline=None)
@given(
    series=st.dictionaries(st.sampled_from(["a", "b", "c"]), st.lists(st.integers(0, 9), min_size=1, max_size=40), min_size=1),
    n=st.integers(1, 6),
    lag=st.integers(1, 4),
)
def test_window_sums_match_pandas(spark, series, n, lag):
    rows = [(u, dt.date(2018, 1, 1) + dt.timedelta(days=2 * i), v) for u, vals in series.items() for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "u string, d date, v long")
    w = by_unit("u", "d")
    got = df.select(
        "u", "d",
        trailing_sum("v", w, n).alias("t"),
        lagged_trailing_sum("v", w, n, lag).alias("l"),
        forward_sum("v", w, n).alias("f"),
    ).toPandas().sort_values(["u", "d"]).reset_index(drop=True)
    pdf = pd.DataFrame(rows, columns=["u", "d", "v"]).sort_values(["u", "d"]).reset_index(drop=True)
    g = pdf.groupby("u")["v"]
    want_t = g.transform(lambda s: s.rolling(n).sum().shift(1))
    want_l = g.transform(lambda s: s.rolling(n).sum().shift(lag))
    want_f = g.transform(lambda s: s.rolling(n).sum().shift(-n))
    for col, want in (("t", want_t), ("l", want_l), ("f", want_f)):
        a = got[col].astype("float").to_numpy()
        b = want.to_numpy(dtype=float)
        assert np.array_equal(np.isnan(a), np.isnan(b)), col
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)]), col
