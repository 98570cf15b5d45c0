"""Seed files: small CSV lookups loaded as typed tables.

Declared seeds (zones, code dictionaries) are read with an explicit schema and
``FAILFAST``, so a malformed row stops the load instead of becoming NULLs.
Inferred seeds (demand, supply) let Spark infer the types.  Quoted values may
hold commas and line breaks; the text ``N/A`` stays text (no NULL marker is configured).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Declared types of the zone lookup.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.IntegerType()),
        T.StructField("Borough", T.StringType()),
        T.StructField("Zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Declared types of a feed's code dictionary.
CODE_SCHEMA = T.StructType(
    [
        T.StructField("FIELD", T.StringType()),
        T.StructField("CODE", T.IntegerType()),
        T.StructField("VALUE", T.StringType()),
    ]
)


DEMAND_SCHEMA = "loc_id long, item_family string, target long, family_subtotal long"
SUPPLY_SCHEMA = "item_number string, item_pos long, item_family string, supply_qty long"


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a seed CSV with a header; declared types if ``schema`` is given."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
    if schema is not None:
        return reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", False).csv(path)
    return reader.option("inferSchema", True).csv(path)
