"""Extract the Canadian files: UTF-8 CSV with a header, with columns read by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, NpriSettings
from wastetrail.functions.numbers import parse_as
from wastetrail.functions.payloads import (
    split_csv_fields,
    split_csv_records,
    csv_value,
    decode_utf8,
)
from wastetrail.functions.text import regexp_extract_or_null
from wastetrail.operators.screening import RowValidator, split_valid_and_quarantined
from wastetrail.sources.downloads import (
    url_file_name,
    get_latest_downloads,
    repartition_in_blocks,
)
from wastetrail.storage.workspace import StageOutput

SOURCE = "npri_file"
TABLE = "npri_reports"

# Types of the non-string columns.
_COLUMN_TYPES = {
    "reporting_year": "int",
    "national_sector_code": "int",
    "quantity": "double",
}


def extract_npri_files(
    landed: DataFrame, settings: NpriSettings = DEFAULTS.npri
) -> StageOutput:
    """Parse the latest download of each Canadian file into one typed row per record.

    Records with too few fields are padded with nulls; those with too many are quarantined.
    ``group_name`` is populated only for the disposals file.
    """
    source_file = regexp_extract_or_null(
        url_file_name(), r"^NPRI_(transfers|disposals)\.csv\z"
    ).alias("source_file")
    # The outer explode emits one null record for a download with no content, so it is quarantined.
    raw_records = F.posexplode_outer(split_csv_records(decode_utf8("content"))).alias(
        "record_no", "text"
    )
    records = (
        get_latest_downloads(landed, SOURCE)
        .select(
            "file_id", source_file, F.isnull("content").alias("is_empty"), "content"
        )
        .select("file_id", "source_file", "is_empty", raw_records)
        .where("record_no > 0 OR is_empty")
    )
    tokenised = repartition_in_blocks(records, "record_no", "file_id").withColumn(
        "values", F.transform(split_csv_fields("text"), csv_value)
    )
    conditions = {
        "no_content": F.col("text").isNotNull(),
        "too_many_fields": F.size("values") <= settings.width,
    }
    typed_columns = {
        name: parse_as(F.get("values", position), _COLUMN_TYPES.get(name, "string"))
        for name, position in settings.positions.items()
    }
    typed_columns["group_name"] = F.when(
        F.col("source_file") == "disposals", typed_columns["group_name"]
    )
    lineage_columns = ("file_id", "source_file")
    flagged = RowValidator(tokenised, quarantine_unless=conditions).flagged(
        *lineage_columns, "text"
    )
    parsed = flagged.withColumns(typed_columns).select(
        *lineage_columns, *typed_columns, "reason", "record"
    )
    return StageOutput(
        TABLE, *split_valid_and_quarantined(parsed, "extract", "file_id")
    )
