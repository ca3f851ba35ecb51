"""Validation of flat readings from loaders that bypass payload validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_json, when

from spokelake.functions.json_types import NOT_AN_OBJECT, decode_document
from spokelake.functions.times import parse_iso_time, utc_date
from spokelake.ingestion.feed_schema import FLAT_READING
from spokelake.operators.rows import with_column_no_pushdown
from spokelake.schemas import RAW_COLUMNS


def validate_flat_records(records: DataFrame) -> DataFrame:
    """Validate each JSON `line` independently, adding `bad_field` and the raw table columns.

    `bad_field` is the first invalid field, `line` if the text is not a JSON object, or null for a
    valid record. The raw columns are null for invalid records. No defaults or repairs are applied.
    """
    document = decode_document(col("line"), FLAT_READING.inspected)
    parsed = with_column_no_pushdown(records, "document", document).select(
        *records.columns,
        "document.is_json",
        "document.value.bad_field",
        "document.value.fields.*",
    )
    typed = parsed.withColumns(
        {
            "ingestion_timestamp": parse_iso_time("ingestion_timestamp"),
            "extra": to_json("extra"),
        }
    ).withColumn("date", utc_date("ingestion_timestamp"))

    # Report an unparseable ingestion timestamp only if no earlier field in the schema is invalid.
    field_names = [field.name for field in FLAT_READING.fields]
    failed_field = col("bad_field")
    bad_field = (
        when(~col("is_json") | (failed_field == NOT_AN_OBJECT), "line")
        .when(
            failed_field.isin(field_names[: field_names.index("ingestion_timestamp")]),
            failed_field,
        )
        .when(col("ingestion_timestamp").isNull(), "ingestion_timestamp")
        .otherwise(failed_field)
    )
    return typed.withColumn("bad_field", bad_field).select(
        *records.columns,
        "bad_field",
        *(when(failed_field.isNull(), col(name)).alias(name) for name in RAW_COLUMNS),
    )


def filter_valid_readings(validated: DataFrame) -> DataFrame:
    """Return the rows with a null `bad_field`, projected to the raw table columns."""
    return validated.filter(col("bad_field").isNull()).select(*RAW_COLUMNS)


def rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records with their original line and first invalid field."""
    return validated.filter(col("bad_field").isNotNull()).select(
        "record_id", "line", "bad_field"
    )
