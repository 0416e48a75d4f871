"""Strict decoding and encoding of flat JSON records for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.values import null_if_not_finite
from tarmac.schemas import JsonField

_READ_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_trouble"}
_NUMBER_KINDS = {"int": "^BIGINT", "double": "^(BIGINT|DECIMAL|DOUBLE)"}

# Include null fields, and write timestamps as ISO 8601 in UTC with microseconds and no zone suffix.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_json(fields: Sequence[JsonField]) -> Column:
    """Serialize the fields' columns to a JSON object keyed by their JSON names."""
    return F.to_json(
        F.struct(*(F.col(field.column).alias(field.name) for field in fields)),
        WRITE_OPTIONS,
    )


def decode_json(
    df: DataFrame, text_column: str, fields: Sequence[JsonField]
) -> DataFrame:
    """Parse the JSON in ``text_column``, adding ``well_formed`` and one column per field.

    Text is well-formed if it is exactly one JSON object; otherwise all its fields are null. A missing,
    mistyped or non-finite field is null without affecting the others. For duplicate keys, the last
    value is used. A string field accepts any value, serialized as compact JSON.

    Clean flat records are parsed once. Only the rest need extra validation, because ``from_json`` alone
    ignores trailing content and does not distinguish a truncated record from a mistyped field.
    """
    text = F.col(text_column)
    record = F.col("_record")
    schema_ddl = ", ".join(f"`{field.name}` {field.type}" for field in fields)
    is_clean = record.isNotNull() & record["_trouble"].isNull()
    closing_brace_offset = F.octet_length(F.substring_index(text, "}", 1))
    parse_result = F.struct(
        F.when(
            is_clean & (closing_brace_offset + 1 == F.octet_length(text)), True
        ).otherwise(_is_single_object(text)),
        F.when(is_clean, record).otherwise(_reparse_numbers(text, record, fields)),
    )
    # The generator blocks predicate pushdown, so filters reuse its output instead of parsing the text again.
    parsed = df.withColumn(
        "_record", F.from_json(text, f"{schema_ddl}, _trouble string", _READ_OPTIONS)
    ).select(
        *df.columns, F.inline(F.array(parse_result)).alias("well_formed", "_values")
    )
    values = F.when(F.col("well_formed"), F.col("_values"))
    columns = {
        field.column: (
            null_if_not_finite(values[field.name])
            if field.type == "double"
            else values[field.name]
        )
        for field in fields
    }
    return parsed.withColumns(columns).drop("_values")


def _is_single_object(text: Column) -> Column:
    """Check that the text parses as exactly one object in a JSON array, both alone and with another appended."""

    def parse_as_array(suffix: str) -> Column:
        return F.from_json(
            F.concat(F.lit("["), text, F.lit(suffix)), "array<struct<>>", _READ_OPTIONS
        )

    is_single_element = (F.array_size(parse_as_array("]")) == 1) & (
        F.array_size(parse_as_array(",{}]")) == 2
    )
    return F.coalesce(text.rlike(r"\A\s*\{") & is_single_element, F.lit(False))


def _reparse_numbers(
    text: Column, record: Column, fields: Sequence[JsonField]
) -> Column:
    """Return the record with its numeric fields reparsed as variants and cast to their declared types.

    This is needed because the typed parse keeps an earlier value when the last value of a duplicate key is mistyped.
    """

    def extract_field(variants: Column, field: JsonField) -> Column:
        if field.type not in _NUMBER_KINDS:
            return record[field.name]
        last_value = variants[field.name]
        return F.when(
            F.schema_of_variant(last_value).rlike(_NUMBER_KINDS[field.type]),
            last_value.try_cast(field.type),
        )

    def build_typed_record(variants: Column) -> Column:
        return F.struct(
            *(extract_field(variants, field).alias(field.name) for field in fields),
            F.lit("").alias("_trouble"),
        )

    variant_schema = ", ".join(
        f"`{field.name}` variant" for field in fields if field.type in _NUMBER_KINDS
    )
    return F.transform(
        F.array(F.from_json(text, variant_schema, _READ_OPTIONS)), build_typed_record
    )[0]
