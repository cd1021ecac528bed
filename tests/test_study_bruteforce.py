"""Study jobs without reference SQL, checked against direct numpy/pandas computations.

The whole small training table is pulled into pandas here only to state the expected
answer; the jobs themselves stay distributed.
"""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sheetwise.plans import study


def _train(root: str) -> pd.DataFrame:
    return pd.read_parquet(Path(root) / "passengers_train.parquet")


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_age_density_matches_direct_sum(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = study.age_density(spark, root).toPandas()
    pdf = _train(root).dropna(subset=["age"])
    for label, grp in pdf.groupby("survived"):
        x = grp["age"].to_numpy(float)
        h = x.std(ddof=1) * len(x) ** -0.2
        grid = np.arange(0, 81, dtype=float)
        want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
        mine = got[got["survived"] == label].sort_values("age")["density"].to_numpy()
        np.testing.assert_allclose(mine, want, rtol=1e-6)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_chi_square_matches_yates_formula(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = study.chi_square_child_survival(spark, root).first()
    pdf = _train(root).dropna(subset=["age"])
    obs = pd.crosstab(pdf["age"] <= 12, pdf["survived"]).reindex(index=[False, True], columns=[0, 1], fill_value=0)
    o = obs.to_numpy(float)
    e = o.sum(1, keepdims=True) * o.sum(0, keepdims=True) / o.sum()
    stat = (np.maximum(0.0, np.abs(o - e) - 0.5) ** 2 / e).sum()
    assert got["statistic"] == pytest.approx(stat, rel=1e-9)
    assert got["p_value"] == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-6, abs=1e-12)
    assert got["dof"] == 1 and got["significant"] == (got["p_value"] < 0.05)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_pooled_t_statistic(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = study.age_t_test(spark, root).first()
    pdf = _train(root).dropna(subset=["age"])
    a = pdf.loc[pdf["survived"] == 1, "age"].to_numpy(float)
    b = pdf.loc[pdf["survived"] == 0, "age"].to_numpy(float)
    sp2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert (got["n1"], got["n0"], got["dof"]) == (len(a), len(b), len(a) + len(b) - 2)
    assert got["t"] == pytest.approx(t, rel=1e-9)
    assert 0.0 <= got["p_value"] <= 1.0


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_correlations_match_pandas_pairwise(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = study.correlation_matrix(spark, root).toPandas()
    pdf = _train(root)
    cols = list(study.CORR_COLUMNS)
    for group, part in [("all", pdf)] + list(pdf.groupby("sex")):
        want = part[cols].astype(float).corr(method="pearson")
        mine = got[got["group"] == group]
        for row in mine.itertuples():
            expected = want.loc[row.a, row.b]
            if pd.isna(expected):
                assert row.corr is None or pd.isna(row.corr)
            else:
                assert row.corr == pytest.approx(expected, abs=1e-9)
