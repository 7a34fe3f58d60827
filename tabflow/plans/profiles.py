"""Nested profile table with list and map columns, and exploding the list.

Profiles are built from the catalogue: ``name`` is the product name, the list column
holds its words in one of several shapes (NULL, empty, words plus a NULL element, or
words), chosen by the item id, and the map column holds the product type and brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.functions.cleaning import split_words
from tabflow.session import read_table

# Declared schema of the profile table.
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("known_languages", T.ArrayType(T.StringType(), True), True),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType(), True), True),
    ]
)


def nested_profiles(catalogue: DataFrame) -> DataFrame:
    """One profile per catalogue row, under :data:`PROFILE_SCHEMA`.

    ``known_languages`` by ``item_id`` mod 5: 0 NULL, 1 empty, 2 the words of the name
    followed by a NULL element, 3 and 4 the words; a NULL name gives NULL.
    ``properties`` maps 'type' to the product type and 'brand' to the first word.
    """
    words = split_words("product_name")
    shape = F.pmod(F.col("item_id"), F.lit(5))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    with_null = F.concat(words, F.array(F.lit(None).cast("string")))
    languages = (
        F.when(F.col("product_name").isNull(), F.lit(None).cast(T.ArrayType(T.StringType())))
        .when(shape == 0, F.lit(None).cast(T.ArrayType(T.StringType())))
        .when(shape == 1, empty)
        .when(shape == 2, with_null)
        .otherwise(words)
    )
    properties = F.create_map(
        F.lit("type"), F.col("product_type"), F.lit("brand"), F.try_element_at(words, F.lit(1))
    )
    return catalogue.select(
        F.col("product_name").alias("name"),
        languages.alias("known_languages"),
        properties.alias("properties"),
    ).to(PROFILE_SCHEMA)


def profiles_from_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """A profile table from literal rows under the declared schema."""
    return spark.createDataFrame(rows, PROFILE_SCHEMA)


def languages_exploded(profiles: DataFrame) -> DataFrame:
    """One row per list element (NULL and empty elements included); NULL or empty lists give none."""
    return profiles.select("name", F.explode("known_languages").alias("language"))


def languages_exploded_outer(profiles: DataFrame) -> DataFrame:
    """As :func:`languages_exploded`, but a NULL or empty list gives one row with NULL language."""
    return profiles.select("name", F.explode_outer("known_languages").alias("language"))


def run_nested_profiles_build(spark: SparkSession, base: str) -> DataFrame:
    return nested_profiles(read_table(spark, base, "product_meta"))


def run_languages_exploded(spark: SparkSession, base: str) -> DataFrame:
    return languages_exploded(run_nested_profiles_build(spark, base))


def run_languages_exploded_outer(spark: SparkSession, base: str) -> DataFrame:
    return languages_exploded_outer(run_nested_profiles_build(spark, base))


_DUCKDB_LANGUAGES = """
  CASE WHEN product_name IS NULL THEN NULL
       WHEN item_id % 5 = 0 THEN NULL
       WHEN item_id % 5 = 1 THEN []::VARCHAR[]
       WHEN item_id % 5 = 2 THEN list_append(string_split(product_name, ' '), NULL)
       ELSE string_split(product_name, ' ') END"""

_DUCKDB_PROFILES = f"SELECT product_name AS name, {_DUCKDB_LANGUAGES} AS lst FROM product_meta"

LANGUAGES_EXPLODED_SQL = f"""
SELECT name, unnest(lst) AS language FROM ({_DUCKDB_PROFILES}) WHERE len(lst) > 0
"""

LANGUAGES_EXPLODED_OUTER_SQL = f"""
SELECT name, unnest(lst) AS language FROM ({_DUCKDB_PROFILES}) WHERE len(lst) > 0
UNION ALL
SELECT name, NULL AS language FROM ({_DUCKDB_PROFILES}) WHERE lst IS NULL OR len(lst) = 0
"""

NESTED_PROFILES_BUILD_SQL = f"""
SELECT product_name AS name, {_DUCKDB_LANGUAGES} AS known_languages,
       MAP {{'type': product_type, 'brand': string_split(product_name, ' ')[1]}} AS properties
FROM product_meta
"""
