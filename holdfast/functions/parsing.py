"""Strict parsing of text and JSON values.

Spark's readers and casts are lenient: they trim, truncate digits, read numbers as timestamps and coerce
anything to a string. These expressions return null unless the input exactly matches the target type.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

_DATE = r"\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d(\.\d+)?"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
    # Unknown fields are skipped, so they may contain numbers of any length.
    "maxNumLen": str(2**31 - 1),
}
# Randomized so that no payload field can be mistaken for a sentinel.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"


def parse_text(text: Column, data_type: DataType, time_separator: str = " ") -> Column:
    """Parse ``text`` as ``data_type``, or return null if invalid. Timestamps look like ``2024-03-09 17:05:00``."""
    match data_type:
        case StringType():
            return text
        case BooleanType():
            pattern = "true|false"
        case IntegralType():
            pattern = r"[+-]?\d+"
        case DecimalType():
            pattern = rf"[+-]?\d*(\.\d{{0,{data_type.scale}}}0*)?"
        case FractionalType():
            pattern = r"[+-]?\d*+\.?\d*([eE][+-]?\d+)?"
        case DateType():
            pattern = _DATE
        case TimestampNTZType():
            pattern = _DATE + time_separator + _TIME
        case _:
            raise TypeError(f"cannot parse text as {data_type.simpleString()}")
    return F.when(text.rlike(rf"\A({pattern})\z"), text.try_cast(data_type))


def read_json_object(text: Column, schema: StructType) -> Column:
    """Parse text into a raw struct for ``json_field``, or null unless it is exactly one JSON object.

    The result is also null if a numeric or boolean field has the wrong type. Spark ignores content
    after the first JSON value, so the text is wrapped in two sentinels containing its hash. Both
    appear at their expected positions only if there is exactly one value between them.
    """
    read_schema = StructType(
        [StructField(field.name, _get_read_type(field.dataType)) for field in schema]
    )
    read_schema.add(_SENTINEL_KEY, LongType())
    envelope_schema = (
        StructType().add("items", ArrayType(read_schema)).add("_error", StringType())
    )
    digest = F.xxhash64(text)
    sentinel = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":'), digest.cast("string"), F.lit("}")
    )
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def unwrap(parsed: Column) -> Column:
        first, payload, last = (F.get(parsed["items"], i) for i in range(3))
        return F.when(
            parsed["_error"].isNull()
            & (first[_SENTINEL_KEY] == digest)
            & (last[_SENTINEL_KEY] == digest),
            payload,
        )

    # Transforming a one-element array binds the result to a lambda variable, so the JSON is parsed only once.
    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, envelope_schema, _STRICT_JSON)), unwrap
        ),
        0,
    )


def json_field(raw: Column, data_type: DataType) -> Column:
    """Convert a field from ``read_json_object`` to ``data_type``, or null if it does not match the type exactly."""
    match data_type:
        case StringType():
            return F.when(F.schema_of_variant(raw) == "STRING", raw.cast(data_type))
        case DecimalType():
            is_number = F.schema_of_variant(raw).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
            return F.when(
                is_number
                & (raw.try_cast(data_type).cast("double") == raw.try_cast("double")),
                raw.try_cast(data_type),
            )
        case FractionalType():
            return F.when(F.abs(raw) < float("inf"), raw)
        case BooleanType() | IntegralType():
            return raw.try_cast(data_type)
        case _:
            return parse_text(raw, data_type, time_separator="T")


def json_field_is_present(raw: Column, data_type: DataType) -> Column:
    """Check that a field from ``read_json_object`` is present and not null."""
    return (
        raw.isNotNull() & ~F.is_variant_null(raw)
        if _get_read_type(data_type) == VariantType()
        else raw.isNotNull()
    )


def _get_read_type(data_type: DataType) -> DataType:
    """Return the type to read a field as, using variant to preserve the JSON type where Spark would coerce it."""
    match data_type:
        case StringType() | DecimalType():
            return VariantType()
        case IntegralType():
            return LongType()
        case BooleanType() | FractionalType():
            return data_type
        case _:
            return StringType()
