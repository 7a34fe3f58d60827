"""House-price regression: prepare, split, fit, predict and evaluate.

The fit is ordinary least squares with an intercept, through MLlib's ``LinearRegression``.

The train/test split hashes each row's values and the number of its repeat with the seed, so
it is reproducible and does not depend on partitioning or row order.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabflow.operators.nearby import AT, nearest_places
from tabflow.session import checkpointed, read_table, run_dir

FEATURES = ["rooms", "bedroom2", "bathroom", "car", "landsize", "building_area", "year_built"]
LABEL = "label"
PREPARED_COLUMNS = ["rooms", "label", "bedroom2", "bathroom", "car", "landsize", "building_area", "year_built"]
DEFAULT_SUBURB = "Kellmoor"
DEFAULT_SEED = 42
_HASH_BUCKETS = 1 << 30


def listings_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "house_listings")


def house_features_prepared(listings: DataFrame, suburb: str = DEFAULT_SUBURB, label: str = "price") -> DataFrame:
    """Rows of ``suburb`` (exact text) with the label and seven features as double.

    Columns are converted first and rows with a NULL or NaN in any of the eight are then
    dropped, so text that does not convert cannot reach the fit.
    """
    rows = listings.where(F.col("suburb") == suburb)
    typed = rows.select(
        *[
            F.col(label if c == LABEL else c).try_cast("double").alias(c)
            for c in PREPARED_COLUMNS
        ]
    )
    return typed.na.drop(how="any", subset=PREPARED_COLUMNS)


def house_feature_vectors(prepared: DataFrame) -> DataFrame:
    """The seven features of each row packed, in :data:`FEATURES` order, into an array."""
    return prepared.select(F.array(*FEATURES).alias("features"), LABEL)


def house_train_test_split(prepared: DataFrame, seed: int = DEFAULT_SEED, test_fraction: float = 0.2) -> DataFrame:
    """Each row with ``is_test``, true for about ``test_fraction`` of rows.

    A row goes to test when the 64-bit hash of the seed and its values falls in the
    lowest ``test_fraction`` of the hash range: reproducible for a seed, independent of
    partitioning and order.  Rows with identical values are numbered and fall to either
    side on their own.
    """
    repeat = F.row_number().over(Window.partitionBy(*PREPARED_COLUMNS).orderBy(F.lit(0)))
    h = F.pmod(F.xxhash64(F.lit(seed), repeat, *PREPARED_COLUMNS), F.lit(_HASH_BUCKETS))
    return prepared.withColumn("is_test", h < F.lit(int(test_fraction * _HASH_BUCKETS)))


def least_squares(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> tuple[dict[str, float], int]:
    """Ordinary least-squares coefficients and intercept, and the number of rows fitted.

    Columns are centred first, so values far from zero (a year near 2000) lose no
    precision.  Raises ``ValueError`` with fewer rows than coefficients or collinear
    features, instead of returning an arbitrary solution.
    """
    columns = features + [label]
    row = train.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in columns]).first()
    if row["n"] < len(features) + 1:
        raise ValueError(f"{row['n']} training rows cannot determine {len(features) + 1} coefficients")
    centred = checkpointed(train.select(*[(F.col(c) - F.lit(row[c])).alias(c) for c in columns]))
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(centred)
    related = Correlation.corr(vectors, "features").first()[0].toArray()
    if not np.isfinite(related).all() or np.linalg.matrix_rank(related, tol=1e-10) < len(features):
        raise ValueError("a feature is constant or collinear with others over the training rows")
    model = fit_with_mllib(centred, features, label)
    fit = {f: float(c) for f, c in zip(features, model.coefficients)}
    fit["intercept"] = float(model.intercept) + row[label] - sum(fit[f] * row[f] for f in features)
    return fit, row["n"]


def fit_least_squares(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL) -> dict[str, float]:
    """Coefficients of :func:`least_squares`, keyed by feature name and 'intercept'."""
    return least_squares(train, features, label)[0]


def coefficients_frame(spark: SparkSession, fit: dict[str, float]) -> DataFrame:
    """The fit as (term, coefficient) rows, features first, then 'intercept'."""
    return spark.createDataFrame(list(fit.items()), "term string, coefficient double")


def predict(rows: DataFrame, fit: dict[str, float], features: list[str] = FEATURES) -> DataFrame:
    """Add ``prediction`` = intercept + Σ coefficient × feature, as a column expression."""
    expr = F.lit(fit["intercept"])
    for f in features:
        expr = expr + F.lit(fit[f]) * F.col(f)
    return rows.withColumn("prediction", expr)


def rmse(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: ``n_test`` and the root mean squared error (NULL over no rows)."""
    err = F.col(label) - F.col("prediction")
    return predictions.agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def price_regression(
    listings: DataFrame, suburb: str = DEFAULT_SUBURB, seed: int = DEFAULT_SEED
) -> tuple[dict[str, float], DataFrame, DataFrame]:
    """Prepare, split, fit, predict and evaluate.

    Returns ``(fit, predictions, summary)`` where ``summary`` is one row with n_train,
    n_test, intercept and rmse.  The split rows are checkpointed once, so every later
    pass reads the same rows without recomputing the preparation.
    """
    split = checkpointed(house_train_test_split(house_features_prepared(listings, suburb), seed))
    train = split.where(~F.col("is_test"))
    test = split.where(F.col("is_test"))
    fit, n_train = least_squares(train)
    predictions = predict(test.select(*FEATURES, LABEL), fit)
    summary = rmse(predictions).select(
        F.lit(n_train).cast("bigint").alias("n_train"),
        "n_test",
        F.lit(fit["intercept"]).alias("intercept"),
        "rmse",
    )
    return fit, predictions, summary


def fit_with_mllib(train: DataFrame, features: list[str] = FEATURES, label: str = LABEL):
    """The same least-squares model through ``pyspark.ml``: vector assembly, then
    ``LinearRegression`` with the normal-equation solver and no regularisation."""
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(train)
    model = LinearRegression(
        featuresCol="features", labelCol=label, solver="normal", regParam=0.0, standardization=False
    ).fit(assembled)
    return model


# ---------------------------------------------------------------- estimates from a stored model


def store_fit(spark: SparkSession, fit: dict[str, float], path: str) -> None:
    """Add ``fit`` to the models at ``path``; the newest one replaces those before it for every reader."""
    version = F.unix_micros(F.current_timestamp()).alias("version")
    coefficients_frame(spark, fit).select("*", version).coalesce(1).write.mode("append").parquet(path)


def load_fit(spark: SparkSession, path: str) -> dict[str, float]:
    """The newest model stored at ``path``."""
    newest = spark.read.parquet(path).groupBy("term").agg(F.max_by("coefficient", "version").alias("coefficient"))
    return {r["term"]: r["coefficient"] for r in newest.collect()}


def typed_listings(listings: DataFrame) -> DataFrame:
    """``suburb``, ``address``, the label and the features as numbers; NaN and texts that are no number are null."""
    names = dict(zip(FEATURES, FEATURES)) | {"price": LABEL}
    numbers = {new: F.col(old).try_cast("double") for old, new in names.items()}
    return listings.select("suburb", "address", *[F.when(~F.isnan(v), v).alias(k) for k, v in numbers.items()])


def house_price_estimates(spark: SparkSession, listings: DataFrame, path: str) -> DataFrame:
    """Fit on all priced listings, store the model at ``path``, and estimate with the stored one.

    One row per listing without a price.  The estimate is null if a feature is missing.
    Fewer than eight training rows or collinear features raise ``ValueError``.
    """
    rows = typed_listings(listings)
    store_fit(spark, fit_least_squares(rows.na.drop(subset=[*FEATURES, LABEL])), path)
    estimated = predict(rows.where(F.col(LABEL).isNull()), load_fit(spark, path))
    return estimated.select("suburb", "address", F.col("prediction").alias("estimated_price"))


def run_house_price_estimates(spark: SparkSession, base: str) -> DataFrame:
    return house_price_estimates(spark, listings_table(spark, base), run_dir(spark, "house_price_model"))


# ---------------------------------------------------------------- comparable sales


def comparable_sales(listings: DataFrame, k: int = 5) -> DataFrame:
    """For every listing without a price, the ``k`` nearest sales of exactly the same dwelling type.

    A sale is a listing with a price.  Listings without a place or dwelling type take no part,
    and NaN counts as missing.  Sales at equally many whole metres come in order of price,
    suburb and address.  A listing that occurs twice gets its sales twice; a sale that does is one.
    """
    numbers = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in (*AT, "price")]
    placed = listings.select("dwelling_type", "suburb", "address", *numbers).dropna(subset=["dwelling_type", *AT])
    sale = {"price": "sale_price", "suburb": "sale_suburb", "address": "sale_address"}
    sales, open_ = placed.where(F.col("price").isNotNull()).withColumnsRenamed(sale), placed.where(F.col("price").isNull())
    nearest = nearest_places(open_, sales, "dwelling_type", list(sale.values()), k)
    return open_.join(nearest, ["dwelling_type", *AT]).select(
        "suburb", "address", "position", "sale_suburb", "sale_address", "sale_price", "metres"
    )


def run_comparable_sales(spark: SparkSession, base: str) -> DataFrame:
    return comparable_sales(listings_table(spark, base))


COMPARABLE_SALES_SQL = """
WITH placed AS (
  SELECT dwelling_type, suburb, address, latitude, longitude, CASE WHEN NOT isnan(price) THEN price END AS price
  FROM house_listings WHERE NOT isnan(latitude) AND NOT isnan(longitude)),
sales AS (SELECT DISTINCT * FROM placed WHERE price IS NOT NULL),
listings AS (SELECT *, ROW_NUMBER() OVER () AS id FROM placed WHERE price IS NULL),
pairs AS (
  SELECT l.id, l.suburb, l.address, s.suburb AS sale_suburb, s.address AS sale_address, s.price AS sale_price,
         CAST(floor(2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(s.latitude - l.latitude) / 2), 2)
           + cos(radians(l.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - l.longitude) / 2), 2))))) AS BIGINT) AS metres
  FROM listings l JOIN sales s USING (dwelling_type))
SELECT suburb, address, CAST(ROW_NUMBER() OVER nearest AS INTEGER) AS position, sale_suburb, sale_address, sale_price, metres
FROM pairs WINDOW nearest AS (PARTITION BY id ORDER BY metres, sale_price, sale_suburb, sale_address)
QUALIFY position <= 5
"""


def run_house_features_prepared(spark: SparkSession, base: str) -> DataFrame:
    return house_features_prepared(listings_table(spark, base))


def run_house_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    return house_feature_vectors(run_house_features_prepared(spark, base))


def run_house_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    return house_train_test_split(run_house_features_prepared(spark, base))


def run_house_price_coefficients(spark: SparkSession, base: str) -> DataFrame:
    split = run_house_train_test_split(spark, base)
    return coefficients_frame(spark, fit_least_squares(split.where(~F.col("is_test"))))


def run_house_price_predictions(spark: SparkSession, base: str) -> DataFrame:
    fit, predictions, _ = price_regression(listings_table(spark, base))
    return predictions


def run_house_price_rmse(spark: SparkSession, base: str) -> DataFrame:
    _, predictions, _ = price_regression(listings_table(spark, base))
    return rmse(predictions)


def run_house_price_coefficients_mllib(spark: SparkSession, base: str) -> DataFrame:
    """The coefficients of the training rows' fit through MLlib, as (term, coefficient)."""
    split = run_house_train_test_split(spark, base)
    model = fit_with_mllib(split.where(~F.col("is_test")))
    fit = {f: float(c) for f, c in zip(FEATURES, model.coefficients)}
    fit["intercept"] = float(model.intercept)
    return coefficients_frame(spark, fit)


def run_price_regression(spark: SparkSession, base: str) -> DataFrame:
    """The summary; all coefficients are written to the run's folder."""
    fit, _, summary = price_regression(listings_table(spark, base))
    coefficients_frame(spark, fit).write.parquet(run_dir(spark, "price_regression"))
    return summary


HOUSE_FEATURES_PREPARED_SQL = """
SELECT CAST(rooms AS DOUBLE) AS rooms, price AS label, bedroom2, bathroom, car, landsize,
       building_area, year_built
FROM house_listings
WHERE suburb = 'Kellmoor'
  AND rooms IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND bedroom2 IS NOT NULL AND NOT isnan(bedroom2) AND bathroom IS NOT NULL AND NOT isnan(bathroom)
  AND car IS NOT NULL AND NOT isnan(car) AND landsize IS NOT NULL AND NOT isnan(landsize)
  AND building_area IS NOT NULL AND NOT isnan(building_area)
  AND year_built IS NOT NULL AND NOT isnan(year_built)
"""

HOUSE_FEATURE_VECTORS_SQL = """
SELECT [CAST(rooms AS DOUBLE), bedroom2, bathroom, car, landsize, building_area, year_built] AS features,
       price AS label
FROM house_listings
WHERE suburb = 'Kellmoor'
  AND rooms IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND bedroom2 IS NOT NULL AND NOT isnan(bedroom2) AND bathroom IS NOT NULL AND NOT isnan(bathroom)
  AND car IS NOT NULL AND NOT isnan(car) AND landsize IS NOT NULL AND NOT isnan(landsize)
  AND building_area IS NOT NULL AND NOT isnan(building_area)
  AND year_built IS NOT NULL AND NOT isnan(year_built)
"""
