"""Person records from ``people_json`` (one JSON object per line).

Invalid lines are skipped (set aside) and repeated lines kept. ``age`` is an
integer when the JSON value is an integer or a quoted string of digits, NULL
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.json_records import PERSON_JSON_SCHEMA, json_records
from tessera.sources.tables import read_lines

TYPED_PERSON_SCHEMA = (
    "id bigint, name string, age int, favorite_color string, favorite_numbers array<int>, city string"
)

# DuckDB statements: valid records and their integer age.
PEOPLE_SQL = """
valid AS (SELECT value FROM people_json WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
people AS (
  SELECT CAST(value->>'$.id' AS BIGINT) AS id,
         value->>'$.name' AS name,
         value->>'$.age' AS age_text,
         CASE WHEN regexp_full_match(value->>'$.age', CASE WHEN json_type(value, '$.age') = 'VARCHAR' THEN '[0-9]+' ELSE '-?[0-9]+' END) THEN TRY_CAST(value->>'$.age' AS INTEGER) END AS age,
         value->>'$.favorite_color' AS favorite_color,
         CAST(value->'$.favorite_numbers' AS INTEGER[]) AS favorite_numbers,
         value->>'$.address.city' AS city
  FROM valid)
"""


def person_records(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(records, rejected)``: valid person objects with ``age`` as an
    integer, and the invalid lines."""
    records, rejected = json_records(read_lines(spark, data_dir, "people_json"), PERSON_JSON_SCHEMA, integers=("age",))
    records = records.withColumn("age", F.col("age").try_cast("int"))
    return records, rejected


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return person_records(spark, data_dir)[0]


def people_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records bound by name to the declared person type."""
    p = people(spark, data_dir)
    return p.select(
        "id",
        "name",
        "age",
        "favorite_color",
        F.col("favorite_numbers").cast("array<int>").alias("favorite_numbers"),
        F.col("address.city").alias("city"),
    )


def people_typed_scan(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed person rows saved as a Parquet table (replacing earlier output)
    and read back; invalid lines set aside."""
    path = out_dir or run_dir(spark, "people_typed")
    people_typed(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.schema(TYPED_PERSON_SCHEMA).parquet(path)


PEOPLE_TYPED_SCAN_SQL = f"""
WITH {PEOPLE_SQL}
SELECT id, name, age, favorite_color, favorite_numbers, city FROM people
"""


def nested_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per favourite number with the person's name and city."""
    p = people(spark, data_dir)
    return p.select(
        "id", "name", F.col("address.city").alias("city"), F.posexplode("favorite_numbers").alias("pos", "number")
    ).select("id", "name", "city", F.col("pos").cast("int").alias("pos"), F.col("number").cast("int").alias("number"))


NESTED_INGEST_SQL = f"""
WITH {PEOPLE_SQL}
SELECT id, name, city, CAST(generate_subscripts(favorite_numbers, 1) - 1 AS INTEGER) AS pos,
       unnest(favorite_numbers) AS number
FROM people
"""


def people_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per age, missing age as its own group."""
    return people(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


PEOPLE_BY_AGE_SQL = f"WITH {PEOPLE_SQL} SELECT age, CAST(count(*) AS BIGINT) AS n FROM people GROUP BY age"


def teen_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``Name: <name>`` lines for persons aged 13 to 19."""
    teens = people(spark, data_dir).where(F.col("age").between(13, 19))
    return teens.select(F.format_string("Name: %s", F.col("name")).alias("value"))


TEEN_NAMES_SQL = f"""
WITH {PEOPLE_SQL}
SELECT 'Name: ' || coalesce(name, 'null') AS value FROM people WHERE age BETWEEN 13 AND 19
"""


def people_as_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's name and age packed into a text-to-text map."""
    p = people(spark, data_dir)
    info = F.create_map(F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string"))
    return p.select("id", info.alias("info"))


PEOPLE_AS_MAPS_SQL = f"""
WITH {PEOPLE_SQL}
SELECT id, MAP {{'name': name, 'age': CAST(age AS VARCHAR)}} AS info FROM people
"""


def people_age_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person with age plus one (NULL stays NULL)."""
    p = people(spark, data_dir)
    return p.select("id", "name", "age", F.try_add(F.col("age"), F.lit(1)).alias("next_age"))


PEOPLE_AGE_NEXT_YEAR_SQL = f"WITH {PEOPLE_SQL} SELECT id, name, age, age + 1 AS next_age FROM people"


def people_older_than(spark: SparkSession, data_dir: str, limit: int = 21) -> DataFrame:
    """Name and age of persons older than ``limit``."""
    return people(spark, data_dir).where(F.col("age") > limit).select("name", "age")


PEOPLE_OLDER_THAN_SQL = f"WITH {PEOPLE_SQL} SELECT name, age FROM people WHERE age > 21"
