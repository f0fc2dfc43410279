"""Extract records from the ``result.records`` array of the Australian service's JSON payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.numbers import parse_as
from wastetrail.functions.payloads import (
    STRICT_JSON_OPTIONS,
    parse_strict_json,
    decode_utf8,
)
from wastetrail.operators.screening import RowValidator, split_valid_and_quarantined
from wastetrail.sources.downloads import get_latest_downloads, repartition_in_blocks
from wastetrail.storage.workspace import StageOutput

TRANSFERS = "npi_transfers"
SUBSTANCES = "npi_substances"

# The JSON fields to extract for each source, and their Spark SQL types.
FIELD_TYPES = {
    TRANSFERS: {
        "record_id": "bigint",
        "report_period": "string",
        "national_facility_id": "string",
        "national_sector_code": "int",
        "national_substance_id": "bigint",
        "national_transfer_class_name": "string",
        "transfer_amount_kg": "double",
        "basis": "string",
    },
    SUBSTANCES: {
        "national_substance_id": "bigint",
        "national_substance_name": "string",
        "cas_number": "string",
    },
}

_PAYLOAD_SCHEMA = "result struct<records: array<string>>"
_ESCAPED_ELEMENT_PATTERN = r'[\[,]\s*+"[^"\\]*+\\'


def extract_npi_payloads(landed: DataFrame, source: str) -> StageOutput:
    """Parse a source's latest payloads into a table named after it, with one typed row per record.

    Records are parsed individually and fields are read as strings before casting, so quoted numbers
    are accepted and an invalid value nulls only its own column. Non-object elements yield null
    fields. A payload that is truncated or has no records array is quarantined as a whole.
    """
    field_types = FIELD_TYPES[source]
    payloads = (
        get_latest_downloads(landed, source)
        .select("file_id", decode_utf8("content").alias("text"))
        .withColumn("elements", _extract_json_records(F.col("text")))
    )
    conditions = {
        "no_content": F.col("text").isNotNull(),
        "unreadable_payload": F.col("elements").isNotNull(),
    }
    elements = (
        RowValidator(payloads, quarantine_unless=conditions)
        .flagged("file_id", "text")
        .select("file_id", "reason", "record", F.posexplode_outer("elements"))
        .where("pos IS NOT NULL OR reason IS NOT NULL")
    )
    raw_fields = F.from_json(
        "col", ", ".join(f"{name} string" for name in field_types), STRICT_JSON_OPTIONS
    )
    typed_columns = [
        parse_as(F.col("texts")[name], dtype).alias(name)
        for name, dtype in field_types.items()
    ]
    parsed = (
        repartition_in_blocks(elements, "pos", "file_id")
        .withColumn("texts", raw_fields)
        .select(
            "file_id",
            F.expr("pos + 1 AS record_no"),
            *typed_columns,
            "reason",
            "record",
        )
    )
    return StageOutput(
        source, *split_valid_and_quarantined(parsed, "extract", "file_id")
    )


def _extract_json_records(text: Column) -> Column:
    """Return the text of each element of the records array, or null for a string-encoded object.

    Spark unquotes string elements, so a string containing JSON looks like a real object. Such
    strings contain escape sequences, so a payload that may have one is parsed again with its
    escapes masked. After masking, only real objects still contain a double quote.
    """
    elements = parse_strict_json(text, _PAYLOAD_SCHEMA)["result"]["records"]
    masked_elements = F.from_json(F.regexp_replace(text, r"\\.", "_"), _PAYLOAD_SCHEMA)[
        "result"
    ]["records"]
    empty_array = F.array().cast("array<string>")
    masked_or_empty = F.coalesce(
        F.when(text.rlike(_ESCAPED_ELEMENT_PATTERN), masked_elements), empty_array
    )
    return F.zip_with(
        elements,
        masked_or_empty,
        lambda element, masked: F.when(masked.isNull() | masked.contains('"'), element),
    )
