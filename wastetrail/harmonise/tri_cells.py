"""Selection of the files, columns and cells of the wide US TRI reports that count as transfers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, TriSettings
from wastetrail.functions.numbers import ZERO_PATTERN, parse_number
from wastetrail.functions.text import strip_whitespace, text_array
from wastetrail.operators.joins import join_lookup
from wastetrail.operators.reshape import column_pairs_to_structs
from wastetrail.operators.screening import not_in_or_null
from wastetrail.sources import tri_layouts as layouts

# Placeholder substance ids that denote a trade secret or a mixture rather than a chemical.
EXCLUDED_SUBSTANCES = ("TRD SECRT", "MIXTURE")

# Basis-of-estimate codes for which a zero amount counts as reported: other approaches, mass
# balance, emission factors, monitoring.
ZERO_BASIS_CODES = ("O", "C", "E", "E1", "E2", "M", "M1", "M2")


def build_file_inventory(reports: DataFrame) -> DataFrame:
    """Return the layout, year, usage flags and row and document counts of each yearly file."""
    files = reports.groupBy("source_file").agg(
        F.count("*").alias("report_rows"),
        F.countDistinct("document_id").alias("documents"),
    )
    return with_file_usage(files).select(
        "source_file",
        "layout",
        "file_year",
        "used",
        "year_complete",
        "report_rows",
        "documents",
    )


def with_file_usage(
    files: DataFrame, settings: TriSettings = DEFAULTS.tri
) -> DataFrame:
    """Add layout, file_year, is_main, used and year_complete to a per-file summary of the reports.

    A file is ``used`` if its layout is valid for its year and that year has a main file.
    """
    # A year has at most three file names. Each unrecognised name gets its own window partition.
    unrecognised_file = F.when(F.col("file_year").isNull(), F.col("source_file"))
    year_window = Window.partitionBy("file_year", unrecognised_file)
    is_valid = layouts.is_layout_valid_for_year(settings.layouts)
    is_main = F.col("layout").isin(
        [k for k, layout in settings.layouts.items() if layout.is_main]
    )
    has_main = F.max(is_valid & is_main).over(year_window)
    has_sewage = F.max(is_valid & ~is_main).over(year_window)
    return files.withColumns(
        layouts.parse_layout_and_year("source_file", settings.layouts)
    ).withColumns(
        {
            "is_main": is_main,
            "used": is_valid & has_main,
            "year_complete": has_main & has_sewage,
        }
    )


def profile_amount_columns(reports: DataFrame) -> DataFrame:
    """Count the null, unparseable and zero cells in each amount column read from each used file.

    An all-zero or all-null column was not on that year's form and is marked as skipped.
    """
    row_counts = reports.groupBy("source_file").agg(
        F.count_if(is_identified_chemical()).alias("report_rows")
    )
    file_columns = (
        with_file_usage(row_counts)
        .where("used AND report_rows > 0")
        .select(
            "source_file",
            F.explode(_map_amount_columns(text_array)).alias("column_name"),
            "report_rows",
        )
    )
    cell_counts = (
        reports.where(is_identified_chemical())
        .select("source_file", F.inline(_build_amount_cells(layouts.AMOUNT_COLUMNS)))
        .where("text IS NOT NULL")
        .groupBy("source_file", "column_name")
        .agg(
            F.expr("count(1) AS filled"),
            F.count_if((F.col("text") == "0") | parse_number("text").isNotNull()).alias(
                "readable"
            ),
            F.expr(f"count_if({_is_zero_sql('text')}) AS zero_cells"),
        )
    )
    return (
        file_columns.join(cell_counts, ["source_file", "column_name"], "left")
        .fillna(0)
        .selectExpr(
            "source_file",
            "column_name",
            "report_rows",
            "report_rows - readable AS null_cells",
            "filled - readable AS unreadable_cells",
            "zero_cells",
            "readable = 0 OR zero_cells = report_rows AS skipped",
        )
    )


def find_active_columns(
    reports: DataFrame,
    settings: TriSettings = DEFAULTS.tri,
    earlier: Column | None = None,
) -> DataFrame:
    """List in ``active`` the amount columns read from each used file that are not all zero.

    All-null columns may be included, as they produce no transfers anyway. If ``earlier`` is given,
    it is a predicate selecting an earlier release's reports. ``active_earlier`` then holds the same
    list for those reports only, or null if the file is unused in that release.
    """
    amount_columns = _map_amount_columns(text_array)
    active_lists = [F.array_except(amount_columns, "idle").alias("active")]
    if earlier is None:
        files = _find_all_zero_columns(reports)
    else:
        # A file splits into at most two groups, and a column is all zero only if it is so in both.
        groups = _find_all_zero_columns(
            reports, earlier.eqNullSafe(True).alias("is_earlier")
        )
        files = groups.groupBy("source_file").agg(
            F.array_intersect(F.min("idle"), F.max("idle")).alias("idle"),
            F.max(F.when(F.col("is_earlier"), F.col("idle"))).alias("idle_earlier"),
        )
        had_main = F.expr(
            "max(is_main AND idle_earlier IS NOT NULL) OVER (PARTITION BY file_year)"
        )
        active_lists.append(
            F.when(had_main, F.array_except(amount_columns, "idle_earlier")).alias(
                "active_earlier"
            )
        )
    used_files = with_file_usage(files, settings).where("used")
    return used_files.select("source_file", "is_main", "file_year", *active_lists)


def unpivot_transfers(
    reports: DataFrame,
    carry: Sequence[str],
    settings: TriSettings = DEFAULTS.tri,
    earlier: Column | None = None,
) -> DataFrame:
    """Unpivot to one row per reported cell, with the ``carry`` columns, class, amount and basis.

    The amount is in the reported units, both as a double (``amount``) and as the raw string
    (``amount_text``). Sewage detail columns take the class of the sewage total, so that they are
    summed downstream. If the ``earlier`` predicate is given, ``is_earlier`` flags the cells that
    the matching reports would produce on their own.
    """
    text = F.col("text")
    basis = F.col("basis")
    column_name = F.col("column_name")
    is_detail = column_name.isin(*layouts.SEWAGE_DETAIL_COLUMNS)
    transfer_class = F.when(is_detail, layouts.SEWAGE_TOTAL_COLUMN).otherwise(
        column_name
    )
    input_columns = dict.fromkeys(
        ["source_file", *carry, *layouts.AMOUNT_AND_BASIS_COLUMNS]
    )
    report_flags, cell_flags = [], []
    if earlier is not None:
        was_reported = F.col("is_earlier") & F.array_contains(
            "active_earlier", column_name
        )
        report_flags = [earlier.alias("is_earlier")]
        cell_flags = [was_reported.alias("is_earlier")]
    chemicals = reports.where(is_identified_chemical()).select(
        *input_columns, *report_flags
    )
    return (
        join_lookup(
            chemicals,
            find_active_columns(reports, settings, earlier),
            ["source_file"],
            "inner",
        )
        .select("*", F.inline_outer(_map_amount_columns(_build_amount_cells)))
        .where(_is_reported(text, basis) & F.array_contains("active", column_name))
        .select(
            *carry,
            transfer_class.alias("national_transfer_class_name"),
            text.try_cast("double").alias("amount"),
            strip_whitespace(basis).alias("basis"),
            text.alias("amount_text"),
            *cell_flags,
        )
    )


def is_identified_chemical() -> Column:
    """Return a predicate that excludes reports on trade secrets and mixtures."""
    return not_in_or_null("national_substance_id", EXCLUDED_SUBSTANCES)


def _find_all_zero_columns(reports: DataFrame, *extra_keys: Column) -> DataFrame:
    """List the all-zero amount columns, grouped by file and any ``extra_keys``."""
    all_zero_sql = ", ".join(
        f"""CASE WHEN count(1) FILTER (WHERE {name} IS NOT NULL AND included AND {_is_zero_sql(name)})
            = count(1) FILTER (WHERE included) THEN '{name}' END"""
        for name in layouts.AMOUNT_COLUMNS
    )
    return (
        reports.withColumn("included", is_identified_chemical())
        .groupBy("source_file", *extra_keys)
        .agg(F.expr(f"array({all_zero_sql})").alias("idle"))
    )


def _build_amount_cells(amounts: Sequence[str]) -> Column:
    pairs = {amount: layouts.BASIS_COLUMNS[amount] for amount in amounts}
    return column_pairs_to_structs(pairs, ("column_name", "text", "basis"))


def _is_reported(text: Column, basis: Column) -> Column:
    # Nearly all cells are null or a plain '0', so filter those out before evaluating any regex.
    is_populated = text.isNotNull() & ((text != "0") | basis.isNotNull())
    has_basis = strip_whitespace(basis).isin(*ZERO_BASIS_CODES)
    return (
        is_populated
        & parse_number(text).isNotNull()
        & (~text.rlike(ZERO_PATTERN) | has_basis)
    )


def _is_zero_sql(column: str) -> str:
    """Return a SQL predicate for a string that represents zero, with a fast path for '0'."""
    return f"({column} = '0' OR {column} RLIKE r'{ZERO_PATTERN}')"


def _map_amount_columns(build_array: Callable[[Sequence[str]], Column]) -> Column:
    """Apply ``build_array`` to the names of the amount columns read from each row's file."""
    has_details = F.col("file_year") >= layouts.FIRST_DETAIL_YEAR
    return (
        F.when(F.col("is_main"), build_array(layouts.MAIN_AMOUNT_COLUMNS))
        .when(has_details, build_array(layouts.SEWAGE_DETAIL_COLUMNS))
        .otherwise(build_array([layouts.SEWAGE_TOTAL_COLUMN]))
    )
