"""Value segments against a pandas brute force; the funnel against equivalent SQL."""

from __future__ import annotations

import numpy as np
import pandas as pd

from shopsignal.plans import features, segments
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_value_segments_match_brute_force(spark, mid_dir):
    got = segments.customer_value_segments(spark, mid_dir).toPandas().set_index("customer_id")
    f = features.features_for(spark, mid_dir).toPandas().set_index("customer_id")
    buyers = f[f["last_purchase_date"].notna()]
    cuts = {c: [np.quantile(buyers[c], p, method="lower") for p in segments.SCORE_CUTS] for c in ("recency_days", "purchase_frequency", "total_spent")}
    for cid, row in f.iterrows():
        g = got.loc[cid]
        if row["last_purchase_date"] is None or row["last_purchase_date"] != row["last_purchase_date"]:
            assert g["segment"] == "never_purchased" and pd.isna(g["r_score"])
            continue
        r = 1 + sum(row["recency_days"] < c for c in cuts["recency_days"])
        fr = 1 + sum(row["purchase_frequency"] > c for c in cuts["purchase_frequency"])
        m = 1 + sum(row["total_spent"] > c for c in cuts["total_spent"])
        assert (g["r_score"], g["f_score"], g["m_score"]) == (r, fr, m)
        if r >= 4 and fr >= 4:
            seg = "champions"
        elif fr >= 4:
            seg = "loyal"
        elif r >= 4 and fr <= 2:
            seg = "new"
        elif r <= 2 and fr >= 3:
            seg = "at_risk"
        elif r <= 2:
            seg = "hibernating"
        else:
            seg = "potential"
        assert g["segment"] == seg


def test_product_funnel_matches_equivalent_sql(spark, odd_dir):
    expected = duck(odd_dir).execute(segments.PRODUCT_FUNNEL_SQL).df()
    assert_same_rows(segments.product_funnel(spark, odd_dir), expected)
