"""Extract the US files: ISO-8859-1, tab-separated, unquoted, with one header line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, TriSettings
from wastetrail.functions.codes import translate
from wastetrail.functions.text import text_array
from wastetrail.operators.screening import RowValidator, split_valid_and_quarantined
from wastetrail.sources.downloads import (
    url_file_name,
    get_latest_downloads,
    repartition_in_blocks,
)
from wastetrail.sources.tri_layouts import (
    AMOUNT_AND_BASIS_COLUMNS,
    IDENTITY_COLUMNS,
    parse_layout_and_year,
    is_layout_valid_for_year,
)
from wastetrail.storage.workspace import StageOutput

SOURCE = "tri_file"
TABLE = "tri_reports"
LOCATION_COLUMNS = ("file_id", "line_no", "layout", "file_year")

_COLUMNS = (*IDENTITY_COLUMNS, *AMOUNT_AND_BASIS_COLUMNS)
_INTEGER_COLUMNS = ("reporting_year", "national_sector_code")
_PARTITION_COLUMNS = ("layout", "file_year")


def extract_tri_files(
    landed: DataFrame, settings: TriSettings = DEFAULTS.tri
) -> StageOutput:
    """Parse the latest download of each US file."""
    return parse_tri_files(get_latest_downloads(landed, SOURCE), settings)


def parse_tri_files(
    downloads: DataFrame, settings: TriSettings = DEFAULTS.tri
) -> StageOutput:
    """Parse each data line into one wide row, with nulls for columns missing from its layout.

    Fields are read from the layout's positions. Lines with too few fields are padded with nulls;
    those with too many are quarantined. With ``follow_labels``, a column found in the file's header
    is read from that position instead, and a line may have as many fields as the header.
    """
    width = translate(
        "layout", {name: layout.width for name, layout in settings.layouts.items()}
    )
    positions = _configured_positions(settings)
    header_columns = []
    if settings.follow_labels:
        width = F.greatest(width, _field_count(_header_line()))
        positions = F.zip_with(positions, "labelled", _resolve_position)
        header_columns = [_header_positions().alias("labelled")]
    lines = (
        _filter_supported_files(downloads, settings)
        .select(
            "file_id",
            *_PARTITION_COLUMNS,
            *header_columns,
            width.alias("width"),
            "content",
        )
        .select(
            "*",
            F.posexplode_outer(F.split(_normalised_content(), "\n")).alias(
                "line_no", "line"
            ),
        )
        .drop("content")
        .withColumn("line_no", F.col("line_no") + 1)
        .where("line IS NULL OR (line_no > 1 AND line <> '')")
    )
    conditions = {
        "no_content": F.col("line").isNotNull(),
        "too_many_fields": _field_count(F.col("line")) <= F.col("width"),
    }
    # Repartition for the write before parsing, so the shuffle moves narrow rows.
    repartitioned = repartition_in_blocks(lines, "line_no", *_PARTITION_COLUMNS)
    flagged = RowValidator(repartitioned, quarantine_unless=conditions).flagged(
        *LOCATION_COLUMNS, "line"
    )
    valid, quarantined = split_valid_and_quarantined(
        flagged, "extract", "file_id", "line_no"
    )
    wide_df = valid.withColumn("positions", positions).select(
        *LOCATION_COLUMNS, _parse_line_fields()
    )
    return StageOutput(TABLE, wide_df, quarantined, _PARTITION_COLUMNS, rebalance=False)


def with_serialised_cells(wide_df: DataFrame) -> DataFrame:
    """Serialise the sparse amount and basis columns as one string, 'column=value|column=value'."""
    names = text_array(AMOUNT_AND_BASIS_COLUMNS)
    values = F.expr(f"array({', '.join(AMOUNT_AND_BASIS_COLUMNS)})")
    entries = F.zip_with(
        names, values, lambda name, value: F.concat(name, F.lit("="), value)
    )
    return wide_df.select(
        *LOCATION_COLUMNS, *IDENTITY_COLUMNS, F.array_join(entries, "|").alias("cells")
    )


def to_reports(wide_df: DataFrame) -> DataFrame:
    """Add ``source_file`` so that regional downloads with the same name form one yearly file."""
    return wide_df.withColumn(
        "source_file", F.format_string("US_%s_%04d.txt", "layout", "file_year")
    )


def audit_headers(landed: DataFrame, settings: TriSettings = DEFAULTS.tri) -> DataFrame:
    """Return the configured columns that are missing or have moved in each file's header."""
    files = _filter_supported_files(
        get_latest_downloads(landed, SOURCE), settings
    ).select(
        "file_id",
        "layout",
        text_array(_COLUMNS).alias("column_name"),
        _configured_positions(settings).alias("configured_position"),
        _header_positions().alias("found_position"),
    )
    expected = F.col("configured_position")
    actual = F.col("found_position")
    return (
        files.select(
            "file_id", "layout", F.inline(F.arrays_zip("column_name", expected, actual))
        )
        .where(expected.isNotNull() & ~expected.eqNullSafe(actual))
        .withColumn("problem", F.when(actual.isNull(), "missing").otherwise("moved"))
    )


def _filter_supported_files(downloads: DataFrame, settings: TriSettings) -> DataFrame:
    """Keep the files whose name specifies a known layout that is valid for the file's year."""
    with_layout = downloads.withColumns(
        parse_layout_and_year(url_file_name(), settings.layouts)
    )
    return with_layout.where(is_layout_valid_for_year(settings.layouts))


def _field_count(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t"))) + 1


def _parse_line_fields() -> Column:
    """Split each line once and extract every output column by its index in ``positions``."""
    columns = []
    for index, name in enumerate(_COLUMNS):
        field = f"nullif(get(fields, positions[{index}]), '')"
        columns.append(
            f"try_cast({field} AS {'int' if name in _INTEGER_COLUMNS else 'string'}) AS {name}"
        )
    # A plain projection of this many columns generates a method too large for the JVM to optimise.
    row_expr = (
        f"transform(array(split(line, chr(9))), fields -> struct({', '.join(columns)}))"
    )
    return F.inline(F.expr(row_expr))


def _normalised_content() -> Column:
    """Decode the file content and normalise CRLF line endings to LF."""
    return F.replace(F.decode("content", "ISO-8859-1"), F.lit("\r\n"), F.lit("\n"))


def _header_line() -> Column:
    return F.substring_index(_normalised_content(), "\n", 1)


def _configured_positions(settings: TriSettings) -> Column:
    """Return each output column's position in the row's layout, or null if it is absent."""
    cases = []
    for layout in settings.layouts.values():
        positions_sql = ", ".join(
            str(layout.positions.get(name, "NULL")) for name in _COLUMNS
        )
        cases.append(f"WHEN '{layout.name}' THEN array({positions_sql})")
    return F.expr(f"CASE layout {' '.join(cases)} END")


def _resolve_position(configured: Column, labelled: Column) -> Column:
    return F.when(configured.isNotNull(), F.coalesce(labelled, configured))


def _header_positions() -> Column:
    """Return each output column's position in the header, or null if it is absent."""
    labels = F.transform(
        F.split(F.lower(_header_line()), "\t"), lambda label: F.trim(label)
    )

    def find_positions(header_labels: Column) -> Column:
        positions = F.transform(
            text_array(_COLUMNS), lambda name: F.array_position(header_labels, name)
        )
        return F.transform(positions, lambda pos: F.when(pos > 0, pos - 1).cast("int"))

    # Wrap the labels in a single-element array so the header is split once, not once per column.
    return F.transform(F.array(labels), find_positions)[0]
