"""Strict decoding of the collector's JSON lines.

``from_json`` would coerce numbers to strings and mask other errors, so payloads are parsed as variants, which
preserve the type of every value.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from hirelens.sources.schemas import COLLECTED_POSTING, DATE

# Misspelt field names used as fallbacks when the canonical field is missing or null.
FIELD_ALIASES = {"schedule": "shedule"}

# The variant types, without precision, that each declared type accepts.
ACCEPTED_TYPES = {
    "bigint": ["BIGINT"],
    "double": ["BIGINT", "DECIMAL", "DOUBLE"],
    "string": ["STRING"],
    "date": ["STRING"],
    "array<string>": ["ARRAY<STRING>", "ARRAY<VOID>"],
}

DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def with_parsed_payload(lines: DataFrame) -> DataFrame:
    """Add ``document``: the ``payload`` as a variant if it is exactly one complete JSON object, otherwise null.

    Duplicate keys take their last value. This requires a session setting, which this function enables as a side effect.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser ignores anything after the first value. Wrap the payload in an array so that trailing text either
    # fails to parse or displaces the checksum expected as the second element.
    checksum = F.xxhash64("payload")
    wrapped_payload = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    is_object = F.col("payload").rlike(r"\A\s*\{") & (
        F.try_variant_get("sealed", "$[1]", "bigint") == checksum
    )
    document = F.when(is_object, F.try_variant_get("sealed", "$[0]", "variant"))
    return (
        lines.withColumn("sealed", wrapped_payload)
        .withColumn("document", document)
        .drop("sealed")
    )


def get_json_field(name: str) -> Column:
    """Return a top-level field of ``document``, or null if it is missing or JSON null."""
    value = F.try_variant_get("document", f"$.{name}", "variant")
    return F.when(~F.is_variant_null(value), value)


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant value."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type == "VOID", "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "STRING", "string")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def decode_postings(lines: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the posting columns. The posting columns are null for rejected lines.

    A line is rejected as "not_object", as "no_id" if the posting id is missing, or as "bad_field" if a known field has
    the wrong type or format. Unknown fields are ignored. Materialize the result before filtering it: predicate
    pushdown would otherwise repeat the parse for every field.
    """
    parsed = with_parsed_payload(lines).withColumns(
        {field.name: _get_field_or_alias(field.name) for field in COLLECTED_POSTING}
    )
    is_malformed = reduce(operator.or_, map(_is_malformed, COLLECTED_POSTING))
    reason = (
        F.when(F.col("document").isNull(), "not_object")
        .when(F.col("vacancy_id").isNull(), "no_id")
        .when(is_malformed, "bad_field")
    )
    typed_columns = (
        F.when(
            F.col("reject_reason").isNull(),
            _try_cast_variant(field.name, field.dataType.simpleString()),
        ).alias(field.name)
        for field in COLLECTED_POSTING
    )
    return parsed.withColumn("reject_reason", reason).select(
        *lines.columns, "reject_reason", *typed_columns
    )


def _get_field_or_alias(name: str) -> Column:
    return (
        F.coalesce(get_json_field(name), get_json_field(FIELD_ALIASES[name]))
        if name in FIELD_ALIASES
        else get_json_field(name)
    )


def _try_cast_variant(column: str, data_type: str) -> Column:
    return F.try_variant_get(column, "$", data_type)


def _is_malformed(field: StructField) -> Column:
    variant_type = F.substring_index(F.schema_of_variant(field.name), "(", 1)
    is_valid = variant_type.isin(ACCEPTED_TYPES[field.dataType.simpleString()])
    if field.dataType == DATE:
        is_valid &= (
            _try_cast_variant(field.name, "string").rlike(DATE_PATTERN)
            & _try_cast_variant(field.name, "date").isNotNull()
        )
    return F.col(field.name).isNotNull() & ~is_valid
