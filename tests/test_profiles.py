"""Profiles and sketches against exact counts computed another way."""

from __future__ import annotations

import numpy as np
import pandas as pd
from helpers import duck
from pyspark.sql import functions as F

from eventcast.operators import stats
from eventcast.plans import profiles


def test_table_profile_counts_every_column(spark, sf001):
    got = profiles.table_profile(spark, sf001).orderBy("position").collect()
    pdf = pd.read_parquet(f"{sf001}/safety_events.parquet")
    assert [r["column"] for r in got] == list(pdf.columns)
    for r in got:
        assert r["rows"] == len(pdf)
        assert r["non_null"] == int(pdf[r["column"]].notna().sum())
    types = {r["column"]: r["data_type"] for r in got}
    assert types["_id"] == "string" and types["seq"] == "bigint"
    assert types["latitude"] == "double" and types["createdDate"] == "timestamp"


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = duck(sf001).sql(profiles.APPROX_CHECK_SQL).df()
    got = profiles.approx_distinct_values(spark, sf001).toPandas()
    merged = exact.merge(got, on="BusinessUnit", how="outer", suffixes=("_x", "_a"))
    assert len(merged) == len(exact) == len(got)
    for col in ("reporters", "job_types"):
        x, a = merged[f"{col}_x"].to_numpy(float), merged[f"{col}_a"].to_numpy(float)
        assert np.all(np.abs(a - x) <= 0.05 * x + 1e-9)


def test_approx_quartiles_have_bounded_rank_error(spark, sf001):
    exact_rows = profiles.describe_numeric(spark, sf001).toPandas()
    approx = profiles.approx_describe_numeric(spark, sf001).toPandas()
    feats = profiles.flow.features(spark, sf001).toPandas()
    assert len(approx) == len(exact_rows)
    for _, r in approx.iterrows():
        vals = np.sort(feats.loc[feats["BusinessUnit"] == r["BusinessUnit"], r["column"]].dropna().to_numpy(float))
        n = len(vals)
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            if n == 0:
                assert pd.isna(q)
                continue
            ranks = np.nonzero(vals == q)[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_exact_quartiles_of_many_kinds_of_values(spark):
    """Continuous, skewed, constant, repeated, infinite, single and missing values, and a null group."""
    kinds = {
        "even": "rand(3)", "skewed": "exp(40 * rand(5))", "constant": "2.5D", "few": "cast(id % 3 as double)",
        "infinite": "if(id % 3 = 0, double('-inf'), id * 1.5D)", "single": "if(id in (4, 7), 1D * id, null)", "missing": "cast(null as double)",
    }
    rows = spark.range(40000).selectExpr("if(id % 4 = 3, null, id % 2) as part", *(f"{sql} as {name}" for name, sql in kinds.items())).cache()
    got = {(r["part"], r["column"]): r for r in stats.describe(rows, ["part"], list(kinds), accuracy=200).collect()}
    quartiles = [f"percentile({name}, array(0.25, 0.5, 0.75)) as {name}" for name in kinds]
    wanted = rows.groupBy("part").agg(*(F.expr(q) for q in quartiles)).collect()
    assert len(got) == len(wanted) * len(kinds)
    for row in wanted:
        for name in kinds:
            found = got[row["part"], name]
            assert [found["q25"], found["q50"], found["q75"]] == (row[name] or [None] * 3)
