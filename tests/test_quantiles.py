"""Approximate quantiles: each returned value's rank is within 1 % of the group size of the exact rank."""

import os

import numpy as np
import pandas as pd

from shelterlens import jobs


def _rank_ok(values, got, q):
    v = np.sort(np.asarray(values))
    n = len(v)
    target = q * n
    lo = np.searchsorted(v, got, side="left")
    hi = np.searchsorted(v, got, side="right")
    # Any rank the returned value can take must come within 1 % of n (at least one position).
    return min(abs(lo - target), abs(hi - target)) <= max(0.01 * n, 1) or lo <= target <= hi


def test_wait_time_quantiles(spark, sf001):
    waits = jobs.surgery_waits(spark, sf001).toPandas()
    waits = waits[waits.wait_days.notna()]
    waits["year"] = pd.to_datetime(waits.report_month).dt.year
    got = jobs.wait_time_quantiles(spark, sf001).toPandas()
    assert len(got) == waits.groupby(["category", "year"]).ngroups
    for r in got.itertuples():
        g = waits[(waits.category == r.category) & (waits.year == r.year)].wait_days
        assert r.n == len(g)
        assert _rank_ok(g, r.p50, 0.5) and _rank_ok(g, r.p90, 0.9)


def test_stay_length_quantiles(spark, sf001):
    v = pd.read_parquet(os.path.join(sf001, "visit.parquet"))
    a = pd.read_parquet(os.path.join(sf001, "animal.parquet"))
    codes = pd.read_parquet(os.path.join(sf001, "code_list.parquet"))
    species = codes[codes.code_set == "species"].set_index("code_id").label
    v = v.merge(a[["animal_id", "species_id"]], on="animal_id", how="left")
    v["species"] = v.species_id.map(species)
    v = v[v.outcome_at.notna() & (v.outcome_at >= v.intake_at)].copy()
    v["days"] = (v.outcome_at.dt.normalize() - v.intake_at.dt.normalize()).dt.days
    v["type"] = v.intake_type.str.strip().fillna("Unknown")
    v["year"] = v.outcome_at.dt.year
    got = jobs.stay_length_quantiles(spark, sf001).toPandas()
    for r in got.itertuples():
        sel = (v.type == r.intake_type) & (v.year == r.year)
        sel &= v.species.isna() if r.species is None else (v.species == r.species)
        g = v[sel].days
        assert r.n == len(g)
        assert all(_rank_ok(g, x, q) for x, q in [(r.q25, 0.25), (r.q50, 0.5), (r.q75, 0.75)])
