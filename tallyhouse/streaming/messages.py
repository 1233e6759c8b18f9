"""Decoding the order topic's JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StructField,
    StructType,
    VariantType,
)

from tallyhouse.functions.numbers import finite_or_null, holds
from tallyhouse.plans.orders.rules import MEASURE_COLUMNS
from tallyhouse.sources.tables import ORDER_FIELDS, SOURCE_COLUMN_NAMES

PAYLOAD_FIELD_NAMES = SOURCE_COLUMN_NAMES["trade_orders"]
KEY_FIELDS = ("order_id", "symbol")
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = "_seal"


def _parse_payload(schema: StructType) -> Column:
    """Parse the payload into a single-element array holding a struct with the source field names.

    The struct is null unless the payload is exactly one JSON object. Spark's parser ignores anything after the first
    value, so the payload is wrapped in a JSON array and followed by a sentinel (its hash) that must parse intact.
    """
    payload_fields = [
        StructField(
            PAYLOAD_FIELD_NAMES.get(f.name, f.name),
            VariantType() if f.name in KEY_FIELDS else f.dataType,
        )
        for f in schema
    ]
    sentinel = xxhash64("payload")
    wrapped = concat(
        lit("["),
        "payload",
        lit(f',{{"{SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        lit("}]"),
    )
    parsed = from_json(
        wrapped,
        ArrayType(
            StructType([*payload_fields, StructField(SENTINEL_FIELD, LongType())])
        ),
        STRICT_JSON_OPTIONS,
    )

    def unwrap_payload(pair: Column) -> Column:
        return when(get(pair, 1)[SENTINEL_FIELD] == sentinel, get(pair, 0))

    return transform(array(parsed), unwrap_payload)


def _extract_field(field: StructField) -> Column:
    value = col("_order")[PAYLOAD_FIELD_NAMES.get(field.name, field.name)]
    if field.name in KEY_FIELDS:
        # Require a JSON string; parsing as StringType would also accept numbers and objects as keys.
        return when(schema_of_variant(value) == "STRING", value.cast("string"))
    return finite_or_null(value) if isinstance(field.dataType, DoubleType) else value


def decode_messages(messages: DataFrame, any_number: bool = False) -> DataFrame:
    """Add the order fields and an ``accepted`` flag, true for a single JSON object with an order ID and a symbol.

    Missing or mistyped fields become null without affecting other fields. With ``any_number``, integer fields
    are parsed as doubles so that fractional or out-of-range quantities still reach validation.
    """
    schema = StructType.fromDDL(ORDER_FIELDS)
    if any_number:
        schema = StructType(
            [
                StructField(f.name, DoubleType()) if f.name in MEASURE_COLUMNS else f
                for f in schema
            ]
        )
    # Exploding the single-element array stops the optimizer from inlining the JSON parse into every field access.
    parsed_df = messages.withColumn("_order", explode_outer(_parse_payload(schema)))
    decoded_df = parsed_df.withColumns(
        {field.name: _extract_field(field) for field in schema}
    ).drop("_order")
    return decoded_df.withColumn(
        "accepted", holds((col("order_id") != "") & (col("symbol") != ""))
    )


def get_accepted_orders(messages: DataFrame, any_number: bool = False) -> DataFrame:
    return decode_messages(messages, any_number).filter("accepted")
