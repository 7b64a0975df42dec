import unicodedata

import numpy as np

from hydrodam.plans import impact
from hydrodam.operators.model import fit_least_squares


def _norm(v):
    if v is None:
        return None
    return " ".join(unicodedata.normalize("NFC", v).split()).casefold()


def test_name_match_matches_brute_force(spark, odd):
    got = {tuple(r) for r in impact.register_dam_name_match(spark, odd).collect()}
    reg = spark.read.parquet(f"{odd}/future_dams.parquet").select("DAM_ID", "DAM_NAME", "COUNTRY").collect()
    dams = spark.read.parquet(f"{odd}/barriers.parquet").selectExpr(
        "BARRIER_ID", "nullif(DAM_NAME, '-99') AS n", "nullif(COUNTRY, '-99') AS c").collect()
    index = {}
    for b, n, c in dams:
        index.setdefault((_norm(n), _norm(c)), set()).add(b)
    expect = set()
    for d, n, c in reg:
        nn, cc = _norm(n), _norm(c)
        if nn in (None, "", "-99") or cc is None:
            continue
        expect |= {(d, b) for b in index.get((nn, cc), ())}
    assert got == expect


def test_name_normalisation_rules(spark):
    # Made-up names: case, spacing and accents.
    reg = spark.createDataFrame([(1, "  Kémo   BARRAGE ", "Chad"), (2, "Kemo Barrage", "Chad"),
                                 (3, "-99", "Chad"), (4, "Kémo Barrage", None)],
                                "dam_id long, dam_name string, country string")
    dams = spark.createDataFrame([(10, "kémo barrage", "CHAD"), (11, None, "Chad")],
                                 "barrier_id long, dam_name string, country string")
    from hydrodam.operators.matching import match_by_name
    assert [tuple(r) for r in match_by_name(reg, dams).collect()] == [(1, 10)]


def test_least_squares_matches_numpy(spark, odd):
    feats = impact.dam_features(spark, odd).toPandas().dropna()
    coef = fit_least_squares(impact.dam_features(spark, odd), impact.FEATURES, impact.TARGET)
    x = np.column_stack([np.ones(len(feats))] + [feats[f].to_numpy() for f in impact.FEATURES])
    beta, *_ = np.linalg.lstsq(x, feats[impact.TARGET].to_numpy(), rcond=None)
    assert np.allclose([coef[k] for k in ["intercept", *impact.FEATURES]], beta, rtol=1e-6, atol=1e-8)


def test_impact_ranking(spark, odd):
    rows = impact.dam_impact_model(spark, odd).collect()
    assert rows
    assert [r["impact_rank"] for r in sorted(rows, key=lambda r: r["impact_rank"])] == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r["impact_rank"])
    losses = [r["predicted_csi_loss"] for r in ordered]
    known = [v for v in losses if v is not None]
    assert losses[:len(known)] == sorted(known, reverse=True)
    assert known and all((r["candidate_reaches"] == 0) <= (r["predicted_csi_loss"] is None) for r in rows)
    entries = spark.read.parquet(f"{odd}/future_dams.parquet").where("upper(trim(STAGE)) IN ('P', 'U')")
    assert sum(r["source"] == "future_dams" for r in rows) == entries.select("DAM_ID").distinct().count()


def test_model_beats_mean_on_held_out_dams(spark, sf01):
    """Fit on about 80 % of the dams (by a hash of their id), score the rest:
    the fitted line must do clearly better than always predicting the training mean."""
    from pyspark.sql import functions as F
    feats = impact.dam_features(spark, sf01).where(F.col(impact.TARGET).isNotNull())
    for f in impact.FEATURES:
        feats = feats.where(F.col(f).isNotNull())
    bucket = F.abs(F.xxhash64("barrier_id")) % 5
    train, test = feats.where(bucket != 0), feats.where(bucket == 0)
    from hydrodam.operators.model import predict
    coef = fit_least_squares(train, impact.FEATURES, impact.TARGET)
    mean = train.agg(F.avg(impact.TARGET)).first()[0]
    err = test.select(((predict(coef) - F.col(impact.TARGET)) ** 2).alias("m"),
                      ((F.lit(mean) - F.col(impact.TARGET)) ** 2).alias("b")).agg(
        F.avg("m"), F.avg("b")).first()
    assert err[0] <= err[1] * 0.8
