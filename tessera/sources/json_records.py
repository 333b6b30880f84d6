"""JSON-lines person records, from a text column or from files.

``age`` arrives as a JSON integer or, rarely, as a quoted number; it is read
as text first and then kept as an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PERSON_JSON_SCHEMA = (
    "id bigint, name string, age string, favorite_color string, favorite_numbers array<bigint>, "
    "address struct<city:string,zip:string>, note string"
)

# Columns of a scanned person record, in the order the JSON reader infers them.
SCANNED_PERSON_SCHEMA = (
    "address struct<city:string,zip:string>, age string, favorite_color string, "
    "favorite_numbers array<bigint>, id bigint, name string, note string"
)


def is_object(text: Column) -> Column:
    """True for text that is one JSON object and nothing else; its keys may repeat.

    The JSON reader stops after the first value. So the text is put into a list
    and into an object, which then are whole only if it is one value: whatever
    follows it can't continue both.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    named = F.from_json(F.concat(F.lit('{"text":'), text, F.lit("}")), "map<string,string>", strict)
    return text.rlike(r"^[ \t\r\n]*\{") & listed.isNotNull() & named.isNotNull()


def json_records(lines: DataFrame, schema: str, col: str = "value", integers: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse a column of JSON-object lines by ``schema``: ``(records, rejected)``.

    Lines that are not JSON objects land in ``rejected`` (one column,
    ``value``). A field that is missing or not of its declared type is NULL,
    and its record stays. Text fields named in ``integers`` keep only JSON
    integers and quoted digits.
    """
    text = F.col(col)
    parsed = lines.select(text.alias("value"), F.coalesce(is_object(text), F.lit(False)).alias("good"), F.from_json(text, schema, {"mode": "PERMISSIVE"}).alias("r"))

    def field(name: str) -> Column:
        if name not in integers:
            return F.col(f"r.{name}")
        found = F.try_variant_get(F.try_parse_json("value"), f"$.{name}", "variant")
        whole = (F.schema_of_variant(found) == "BIGINT") | F.col(f"r.{name}").rlike(r"^[0-9]+\z")
        return F.when(whole, F.col(f"r.{name}"))

    names = [f.name for f in StructType.fromDDL(schema).fields]
    records = parsed.where("good").select(*[field(n).alias(n) for n in names])
    return records, parsed.where("not good").select("value")


def json_scan(spark: SparkSession, path: str, schema: str) -> tuple[DataFrame, DataFrame]:
    """``json_records`` of JSON-lines files."""
    return json_records(spark.read.text(path), schema)
