"""Convert generic tracking events, with the item ID in a JSON payload, to the shop action schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_actions(events: DataFrame, item_field: str = "k") -> DataFrame:
    """Parse events with ``ts``, ``event_type`` and a JSON ``props`` object into ``user_id, item_id, behavior, ts_s``."""
    return events.select(
        "user_id",
        F.explode(F.array(extract_json_integer(F.col("props"), item_field))).alias(
            "item_id"
        ),
        F.col("event_type").alias("behavior"),
        F.unix_seconds("ts").alias("ts_s"),
    )


def extract_json_integer(payload: Column, field: str) -> Column:
    """Return a top-level field of a well-formed JSON object if it is a plain integer that fits BIGINT, else null.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is parsed as the first
    element of an array and must be followed directly by a sentinel. The sentinel is the payload's own hash, so the
    payload cannot spoof it.
    """
    sentinel = F.xxhash64(payload)
    json_array = F.concat(
        F.lit("["),
        payload,
        F.lit(","),
        F.to_json(F.struct(sentinel.alias(field))),
        F.lit("]"),
    )
    values = F.from_json(
        json_array, ArrayType(StructType().add(field, LongType())), STRICT_JSON_OPTIONS
    )[field]
    return F.when(F.get(values, 1) == sentinel, F.get(values, 0))
