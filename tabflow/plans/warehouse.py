"""Star-schema load of the daily testing counts.

``state_testing`` (date, state, total_samples, negative, positive) is split into a date
dimension, a state dimension and an unaggregated fact table.  Surrogate ids are dense,
1..k in natural-key order (NULL first), so they depend only on the set of keys: the
dimensions are computed once, checkpointed, and the facts join to those same tables,
so all three writes agree.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.functions.cleaning import safe_ratio
from tabflow.operators.numbering import dense_ids
from tabflow.session import read_table, run_dir, stored
from tabflow.sources.files import EXACT_TEXT, read_csv, write_csv


# Folder and columns of each stored table of the star schema.
STAR_SCHEMAS = {
    "dimDate": "Date date, DateId bigint",
    "dimState": "State string, StateId bigint",
    "factData": "StateId bigint, DateId bigint, TotalSamples double, Positive double, Negative double",
}


def testing_table(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "state_testing")


def dim_date(testing: DataFrame) -> DataFrame:
    """Each distinct ``date`` with its ``DateId``."""
    ids = dense_ids(testing, "date", "DateId")
    return ids.select(F.col("date").alias("Date"), "DateId")


def dim_state(testing: DataFrame) -> DataFrame:
    """Each distinct ``state`` (exact text, NULL once) with its ``StateId``."""
    ids = dense_ids(testing, "state", "StateId")
    return ids.select(F.col("state").alias("State"), "StateId")


def fact_testing(testing: DataFrame, dates: DataFrame, states: DataFrame) -> DataFrame:
    """Every row with a state, carrying its state and date ids and the three counts.

    Rows with a NULL state have a dimension row but no fact, as an equality join on the
    state drops them.  Pass stored dimensions: Spark then knows how small they are
    and broadcasts them, whatever the size of the facts.
    """
    return (
        testing.join(states, testing["state"] == states["State"], "inner")
        .join(dates, testing["date"] == dates["Date"], "inner")
        .select(
            "StateId",
            "DateId",
            F.col("total_samples").alias("TotalSamples"),
            F.col("positive").alias("Positive"),
            F.col("negative").alias("Negative"),
        )
    )


def star_schema(testing: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(dim_date, dim_state, facts)`` sharing one computation of each dimension."""
    dates = stored(dim_date(testing), "dim_date")
    states = stored(dim_state(testing), "dim_state")
    return dates, states, fact_testing(testing, dates, states)


def write_star_schema(testing: DataFrame, out: str) -> None:
    """Write ``dimDate``, ``dimState`` and ``factData`` as headed CSV folders under ``out``."""
    for name, df in zip(STAR_SCHEMAS, star_schema(testing)):
        write_csv(df, f"{out}/{name}", **EXACT_TEXT)


def read_star_schema(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(dim_date, dim_state, facts)`` as :func:`write_star_schema` stored them."""
    dates, states, facts = (
        read_csv(spark, f"{out}/{name}", schema, multiLine=name == "dimState", **EXACT_TEXT) for name, schema in STAR_SCHEMAS.items()
    )
    return dates, states, facts


def state_testing_report(dates: DataFrame, states: DataFrame, facts: DataFrame) -> DataFrame:
    """Samples tested, positive samples and their share per state and calendar month.

    The counts are running totals, so a month's figure is its largest one.  Facts are
    reduced per state and date before they meet the dimensions.
    """
    counted = [F.max(F.when(~F.isnan(c), F.col(c))).alias(c) for c in ("TotalSamples", "Positive")]
    daily = facts.groupBy("StateId", "DateId").agg(*counted)
    named = daily.join(dates, "DateId").join(states.where(F.col("State").isNotNull()), "StateId")
    monthly = named.groupBy(F.col("State").alias("state"), F.year("Date").alias("year"), F.month("Date").alias("month")).agg(
        F.max("TotalSamples").alias("total_samples"), F.max("Positive").alias("positive")
    )
    return monthly.withColumn("positive_share", safe_ratio("positive", "total_samples"))


def run_star_dim_date(spark: SparkSession, base: str) -> DataFrame:
    dates = stored(dim_date(testing_table(spark, base)), "dim_date")
    write_csv(dates, f"{run_dir(spark, 'star')}/dimDate", **EXACT_TEXT)
    return dates


def run_star_dim_state(spark: SparkSession, base: str) -> DataFrame:
    states = stored(dim_state(testing_table(spark, base)), "dim_state")
    write_csv(states, f"{run_dir(spark, 'star')}/dimState", **EXACT_TEXT)
    return states


def run_star_fact_testing(spark: SparkSession, base: str) -> DataFrame:
    """The facts, as read back from the star schema's CSV folders."""
    out = run_dir(spark, "star")
    write_star_schema(testing_table(spark, base), out)
    return read_star_schema(spark, out)[2]


def run_state_testing_report(spark: SparkSession, base: str) -> DataFrame:
    """The monthly report from a star schema stored for this run."""
    out = run_dir(spark, "star")
    write_star_schema(testing_table(spark, base), out)
    return state_testing_report(*read_star_schema(spark, out))


# ---------------------------------------------------------------- a star schema that grows by loads

# Parquet tables of a growing star schema.  ``loads`` names the loads that are complete; facts of others do not count.
GROWING_SCHEMAS = {**STAR_SCHEMAS, "factData": STAR_SCHEMAS["factData"] + ", Load string", "loads": "Year int, Load string"}


def _growing_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    return spark.read.schema(GROWING_SCHEMAS[name]).parquet(f"{out}/{name}")


def _add_keys(dimension: DataFrame, keys: DataFrame, path: str) -> None:
    """Give each of ``keys`` that ``dimension`` lacks an id above all ids in use."""
    key, id_name = dimension.columns
    known = dimension.select(F.col(key).alias("known"))
    new = keys.distinct().join(known, F.col(key).eqNullSafe(F.col("known")), "left_anti")
    last = dimension.agg(F.max(id_name)).first()[0] or 0
    dense_ids(new, key, id_name).select(key, (F.col(id_name) + last).alias(id_name)).write.mode("append").parquet(path)


def add_year(spark: SparkSession, testing: DataFrame, year: int, out: str) -> bool:
    """Add the counts of one calendar year to the star schema at ``out``; false if it holds that year already.

    Dates and states already stored keep their ids.  The year counts as loaded only once all
    its facts are stored, so a load that broke off can simply be repeated.  Loads must follow
    one another, not run at the same time.
    """
    for name, schema in GROWING_SCHEMAS.items():
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out}/{name}")
    if not _growing_table(spark, out, "loads").where(F.col("Year") == year).isEmpty():
        return False
    rows = testing.where(F.col("date").between(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))))
    for name, column in (("dimDate", F.col("date").alias("Date")), ("dimState", F.col("state").alias("State"))):
        _add_keys(_growing_table(spark, out, name), rows.select(column), f"{out}/{name}")
    load = uuid.uuid4().hex
    facts = fact_testing(rows, _growing_table(spark, out, "dimDate"), _growing_table(spark, out, "dimState"))
    facts.withColumn("Load", F.lit(load)).write.mode("append").parquet(f"{out}/factData")
    spark.createDataFrame([(year, load)], GROWING_SCHEMAS["loads"]).write.mode("append").parquet(f"{out}/loads")
    return True


def read_growing_star(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(dim_date, dim_state, facts)`` of all complete loads at ``out``."""
    dates, states, facts, loads = (_growing_table(spark, out, name) for name in GROWING_SCHEMAS)
    return dates, states, facts.join(loads.select("Load"), "Load", "left_semi").drop("Load")


def facts_per_year(dates: DataFrame, states: DataFrame, facts: DataFrame) -> DataFrame:
    """How many facts each state has in each year, with the state's id."""
    daily = facts.groupBy("StateId", "DateId").agg(F.count(F.lit(1)).alias("facts"))
    named = daily.join(dates, "DateId").join(states, "StateId")
    return named.groupBy(F.year("Date").alias("year"), "State", "StateId").agg(F.sum("facts").alias("facts"))


def star_schema_yearly_loads(spark: SparkSession, testing: DataFrame, out: str) -> DataFrame:
    """Load every year of ``testing`` into the star schema at ``out``, oldest first, and count its facts per year.

    Years that ``out`` holds already are left as they are.
    """
    for row in testing.select(F.year("date").alias("year")).dropna().distinct().orderBy("year").collect():
        add_year(spark, testing, row["year"], out)
    return facts_per_year(*read_growing_star(spark, out))


def run_star_schema_yearly_loads(spark: SparkSession, base: str) -> DataFrame:
    """The facts per year after all loads; the second pass over the years finds them loaded and adds nothing."""
    testing, out = testing_table(spark, base), run_dir(spark, "growing_star")
    star_schema_yearly_loads(spark, testing, out)
    return star_schema_yearly_loads(spark, testing, out)


STAR_DIM_DATE_SQL = """
SELECT date AS "Date", CAST(ROW_NUMBER() OVER (ORDER BY date ASC NULLS FIRST) AS BIGINT) AS "DateId"
FROM (SELECT DISTINCT date FROM state_testing)
"""

STAR_DIM_STATE_SQL = """
SELECT state AS "State", CAST(ROW_NUMBER() OVER (ORDER BY state ASC NULLS FIRST) AS BIGINT) AS "StateId"
FROM (SELECT DISTINCT state FROM state_testing)
"""

STAR_FACT_TESTING_SQL = f"""
SELECT s."StateId", d."DateId", t.total_samples AS "TotalSamples", t.positive AS "Positive",
       t.negative AS "Negative"
FROM state_testing t
JOIN ({STAR_DIM_STATE_SQL}) s ON t.state = s."State"
JOIN ({STAR_DIM_DATE_SQL}) d ON t.date = d."Date"
"""

STATE_TESTING_REPORT_SQL = """
WITH monthly AS (
  SELECT state, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         MAX(CASE WHEN NOT isnan(total_samples) THEN total_samples END) AS total_samples,
         MAX(CASE WHEN NOT isnan(positive) THEN positive END) AS positive
  FROM state_testing WHERE state IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN total_samples <> 0 THEN positive / total_samples END AS positive_share FROM monthly
"""
