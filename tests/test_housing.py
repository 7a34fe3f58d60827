import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabflow.plans import housing

LISTING = (
    "suburb string, rooms bigint, price double, bedroom2 double, bathroom double, car double, "
    "landsize double, building_area double, year_built double"
)
WEIGHTS = [90000.0, 20000.0, 40000.0, 10000.0, 300.0, 2000.0, 100.0]


def synthetic(spark, n=400, noise=1.0, suburb="Kellmoor"):
    """Listings made up for the tests, priced by known weights plus noise."""
    rng = np.random.default_rng(7)
    rows = []
    for k in range(n):
        f = [1 + k % 5, 1 + k % 3, 1 + k % 2, k % 7, 100 + (k * 37) % 401, 50 + (k * 13) % 151, 1900 + (k * 11) % 113]
        price = 5000.0 + float(np.dot(WEIGHTS, f)) + noise * rng.normal()
        rows.append((suburb, f[0], price, *[float(x) for x in f[1:]]))
    return spark.createDataFrame(rows, LISTING)


def test_prepared_rows_drop_nulls_and_nan(spark):
    rows = [("Kellmoor", 3, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0), ("Kellmoor", 3, float("nan"), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
            ("Kellmoor", 3, 1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0), ("kellmoor", 3, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)]
    p = housing.house_features_prepared(spark.createDataFrame(rows, LISTING))
    assert p.count() == 1
    assert p.columns == housing.PREPARED_COLUMNS
    assert dict(p.dtypes) == {c: "double" for c in housing.PREPARED_COLUMNS}


def test_text_features_that_do_not_convert_are_dropped(spark):
    rows = spark.createDataFrame([("Kellmoor", "3"), ("Kellmoor", "n/a")], "suburb string, rooms string")
    rows = rows.select("suburb", "rooms", *[F.lit(1.0).alias(c) for c in
                       ["price", "bedroom2", "bathroom", "car", "landsize", "building_area", "year_built"]])
    assert housing.house_features_prepared(rows).count() == 1


def test_fit_recovers_weights_and_matches_numpy(spark):
    prepared = housing.house_features_prepared(synthetic(spark))
    fit = housing.fit_least_squares(prepared)
    for w, f in zip(WEIGHTS, housing.FEATURES):
        assert fit[f] == pytest.approx(w, rel=1e-3)
    pdf = prepared.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy() for f in housing.FEATURES])
    beta, *_ = np.linalg.lstsq(x, pdf["label"].to_numpy(), rcond=None)
    assert fit["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for b, f in zip(beta[1:], housing.FEATURES):
        assert fit[f] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_fit_agrees_with_mllib(spark):
    prepared = housing.house_features_prepared(synthetic(spark))
    fit = housing.fit_least_squares(prepared)
    model = housing.fit_with_mllib(prepared)
    assert model.intercept == pytest.approx(fit["intercept"], rel=1e-5)
    for c, f in zip(model.coefficients, housing.FEATURES):
        assert c == pytest.approx(fit[f], rel=1e-5)


def test_fit_refuses_too_few_rows_or_collinear_features(spark):
    prepared = housing.house_features_prepared(synthetic(spark, n=5))
    with pytest.raises(ValueError):
        housing.fit_least_squares(prepared)
    collinear = housing.house_features_prepared(synthetic(spark)).withColumn("car", F.col("rooms") * 2)
    with pytest.raises(ValueError):
        housing.fit_least_squares(collinear)


def test_equal_rows_fall_to_both_sides(spark):
    rows = spark.range(1000).select(*[F.lit(1.0).alias(c) for c in housing.PREPARED_COLUMNS])
    assert 130 <= housing.house_train_test_split(rows).where("is_test").count() <= 270


def test_split_is_reproducible_and_near_the_fraction(spark, sf001):
    prepared = housing.run_house_features_prepared(spark, sf001)
    a = housing.house_train_test_split(prepared.coalesce(1), seed=3).collect()
    b = housing.house_train_test_split(prepared.repartition(5).orderBy(F.rand()), seed=3).collect()
    assert sorted(a, key=tuple) == sorted(b, key=tuple)
    big = housing.house_train_test_split(housing.house_features_prepared(synthetic(spark, n=3000))).collect()
    share = sum(r.is_test for r in big) / len(big)
    assert abs(share - 0.2) <= 4 * math.sqrt(0.16 / len(big))
    other = housing.house_train_test_split(prepared, seed=4).collect()
    assert sorted(a, key=tuple) != sorted(other, key=tuple)


def test_regression_summary_agrees_with_parts(spark, sf001):
    fit, predictions, summary = housing.price_regression(housing.listings_table(spark, sf001))
    s = summary.collect()[0]
    split = housing.run_house_train_test_split(spark, sf001)
    assert s.n_train == split.where("NOT is_test").count()
    assert s.n_test == split.where("is_test").count()
    assert s.intercept == pytest.approx(fit["intercept"])
    pdf = predictions.toPandas()
    assert s.rmse == pytest.approx(math.sqrt(((pdf.label - pdf.prediction) ** 2).mean()))
    coef = {r.term: r.coefficient for r in housing.run_house_price_coefficients(spark, sf001).collect()}
    assert set(coef) == set(housing.FEATURES) | {"intercept"}
    assert coef["intercept"] == pytest.approx(fit["intercept"])


def test_training_error_is_minimal(spark):
    prepared = housing.house_features_prepared(synthetic(spark, noise=5000.0))
    fit = housing.fit_least_squares(prepared)
    pdf = housing.predict(prepared, fit).toPandas()
    best = ((pdf.label - pdf.prediction) ** 2).sum()
    for f in housing.FEATURES:
        nudged = dict(fit)
        nudged[f] *= 1.0001
        other = housing.predict(prepared, nudged).toPandas()
        assert ((other.label - other.prediction) ** 2).sum() >= best


def test_rmse_of_no_rows_is_null(spark):
    empty = spark.createDataFrame([], "label double, prediction double")
    r = housing.rmse(empty).collect()[0]
    assert r.n_test == 0 and r.rmse is None


def test_fit_stays_accurate_far_from_zero(spark):
    prepared = housing.house_features_prepared(synthetic(spark)).withColumn("year_built", F.col("year_built") + 1e7)
    fit = housing.fit_least_squares(prepared)
    pdf = prepared.toPandas()
    x = np.column_stack([np.ones(len(pdf))] + [pdf[f].to_numpy() for f in housing.FEATURES])
    beta, *_ = np.linalg.lstsq(x, pdf["label"].to_numpy(), rcond=None)
    for b, f in zip(beta[1:], housing.FEATURES):
        assert fit[f] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_mllib_coefficients_query_agrees(spark, sf001):
    ours = {r.term: r.coefficient for r in housing.run_house_price_coefficients(spark, sf001).collect()}
    mllib = {r.term: r.coefficient for r in housing.run_house_price_coefficients_mllib(spark, sf001).collect()}
    assert set(ours) == set(mllib)
    for term, value in ours.items():
        assert mllib[term] == pytest.approx(value, rel=1e-5, abs=1e-6)


def test_estimates_come_from_the_newest_stored_model(spark, tmp_path):
    """Listings made up for the test; those without a price get what the fit on the others gives."""
    path = str(tmp_path / "model")
    listings = synthetic(spark, noise=0.0).withColumn("address", F.col("landsize").cast("string"))
    open_ones = listings.limit(3).withColumn("price", F.lit(None).cast("double"))
    odd = open_ones.limit(1).withColumn("car", F.lit(float("nan"))).withColumn("price", F.lit(float("nan")))
    housing.store_fit(spark, dict.fromkeys([*housing.FEATURES, "intercept"], 1.0), path)
    out = housing.house_price_estimates(spark, listings.unionByName(open_ones).unionByName(odd), path)
    told = {r.address: r.price for r in listings.collect()}
    got = out.collect()
    assert len(got) == 4 and sum(r.estimated_price is None for r in got) == 1
    assert all(r.estimated_price == pytest.approx(told[r.address], rel=1e-6) for r in got if r.estimated_price is not None)
    assert housing.load_fit(spark, path)["rooms"] == pytest.approx(WEIGHTS[0], rel=1e-6)
    with pytest.raises(ValueError):
        housing.house_price_estimates(spark, listings.limit(5), path)
