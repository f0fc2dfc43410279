"""Data quality checks on the raw reports and code lists, before any joins."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS
from wastetrail.functions.cas import compact_cas
from wastetrail.functions.numbers import parse_number
from wastetrail.functions.text import as_column
from wastetrail.harmonise import tri_cells, tri_totals
from wastetrail.harmonise.npi import validate_npi
from wastetrail.harmonise.npri import validate_npri
from wastetrail.operators.exact_sums import add_up_parts, explode_decimal_parts
from wastetrail.operators.reshape import union_by_name, union_with_source_tag
from wastetrail.operators.screening import KEPT
from wastetrail.registers import NPI, NPRI, TRI
from wastetrail.sources import tri_layouts as layouts
from wastetrail.sources.inputs import CodeLists, RegisterReports
from wastetrail.standardise.vintages import edition_mapping


def reconcile_raw_rows(reports: RegisterReports) -> DataFrame:
    """Count the raw rows of each register by outcome: kept, or the reason they were dropped.

    Reuses the harmonisers' validation rules so that the counts stay consistent with their output.
    """
    outcome_dfs = {
        TRI.name: _count_tri_outcomes(reports.tri_reports),
        NPRI.name: _count_npri_outcomes(reports.npri_reports),
        NPI.name: _count_npi_outcomes(reports.npi_transfers, reports.npi_substances),
    }
    grouped = union_with_source_tag(outcome_dfs, "register").groupBy("register", "fate")
    return grouped.agg(F.sum("count").alias("raw_rows")).where("raw_rows > 0")


def _count_tri_outcomes(reports_df: DataFrame) -> DataFrame:
    """Count TRI rows by outcome. Eligible rows are 'no_amount' unless unpivoting yields an amount."""
    is_chemical = tri_cells.is_identified_chemical().alias("is_chemical")
    file_counts_df = tri_cells.with_file_usage(
        reports_df.groupBy("source_file", is_chemical).count()
    )
    initial_outcome = (
        F.when(~F.col("used"), "unused_file")
        .when(~F.col("is_chemical"), "excluded_substance")
        .otherwise("no_amount")
    )
    numbered_df = reports_df.withColumn("row_id", F.monotonically_increasing_id())
    validator = tri_totals.validate_transfers(numbered_df, carry=("row_id",))
    reclassified_df = (
        validator.with_fate()
        .groupBy("fate")
        .agg(F.countDistinct("row_id").alias("rows"))
    )
    return file_counts_df.select(initial_outcome.alias("fate"), "count").unionByName(
        reclassified_df.selectExpr(
            "stack(2, fate, rows, 'no_amount', -rows) AS (fate, count)"
        )
    )


def _count_npri_outcomes(reports_df: DataFrame) -> DataFrame:
    """Count NPRI rows by outcome. A facility has a sector if any of its valid rows has one."""
    facility_counts_df = (
        validate_npri(reports_df)
        .with_fate()
        .groupBy("fate", "national_facility_id")
        .agg(
            F.count("*").alias("count"),
            F.expr("bool_or(national_sector_code <> 0) AS placed"),
        )
    )
    return _mark_dropped_unless(facility_counts_df, "placed", "no_sector")


def _count_npi_outcomes(transfers_df: DataFrame, substances_df: DataFrame) -> DataFrame:
    known_substances_df = substances_df.selectExpr(
        "national_substance_id", "true AS listed"
    ).distinct()
    counts_df = (
        validate_npi(transfers_df)
        .with_fate()
        .groupBy("fate", "national_substance_id")
        .count()
    )
    joined_df = counts_df.join(known_substances_df, "national_substance_id", "left")
    return _mark_dropped_unless(joined_df, "listed", "unknown_substance")


def _mark_dropped_unless(counts_df: DataFrame, flag_col: str, reason: str) -> DataFrame:
    is_dropped = (F.col("fate") == KEPT) & ~F.col(flag_col).eqNullSafe(True)
    return counts_df.select(
        F.when(is_dropped, reason).otherwise(F.col("fate")).alias("fate"), "count"
    )


def check_input_keys(reports: RegisterReports, code_lists: CodeLists) -> DataFrame:
    """Find duplicate keys, which would fan out a join, and orphan keys, which would drop rows."""
    class_name = "national_transfer_class_name"
    substance_id = "national_substance_id"
    group_id = "generic_substance_id"
    substance_ids_df = reports.npi_substances.select(substance_id)
    npri_classes_df = code_lists.class_crosswalk.where(
        F.col("register") == NPRI.name
    ).select(class_name)
    generic_ids_df = code_lists.substance_crosswalk.select(
        F.explode(F.array(group_id, compact_cas("cas_number")))
    )
    class_key = F.concat("register", F.lit("|"), class_name)
    return union_by_name(
        [
            _find_duplicate_keys("npi_transfers", reports.npi_transfers, "record_id"),
            _find_duplicate_keys(
                "npi_substances", reports.npi_substances, substance_id
            ),
            _find_duplicate_keys(
                "class_crosswalk", code_lists.class_crosswalk, class_key
            ),
            _find_orphan_keys(
                "npi_transfers", reports.npi_transfers, substance_id, substance_ids_df
            ),
            _find_orphan_keys(
                "npri_reports", reports.npri_reports, class_name, npri_classes_df
            ),
            _find_orphan_keys(
                "category_members",
                code_lists.category_members,
                group_id,
                generic_ids_df,
            ),
        ]
    )


def _find_duplicate_keys(table: str, df: DataFrame, key: Column | str) -> DataFrame:
    return _format_violations(
        table, "duplicate", _count_by_key(df, key).where("count > 1")
    )


def _find_orphan_keys(
    table: str, df: DataFrame, key: str, parent_keys_df: DataFrame
) -> DataFrame:
    orphans_df = _count_by_key(df, key).join(
        parent_keys_df.toDF("key"), "key", "left_anti"
    )
    return _format_violations(table, "orphan", orphans_df)


def _count_by_key(df: DataFrame, key: Column | str) -> DataFrame:
    return (
        df.select(as_column(key).alias("key"))
        .where("key IS NOT NULL")
        .groupBy("key")
        .count()
    )


def _format_violations(table: str, rule: str, counts_df: DataFrame) -> DataFrame:
    return counts_df.selectExpr(
        f"'{table}' AS table_name",
        f"'{rule}' AS rule",
        "string(key) AS key_value",
        "count AS affected_rows",
    )


def check_sewage_totals(reports_df: DataFrame) -> DataFrame:
    """Find forms whose stated sewage total differs from the sum of the details used in its place."""
    # Always emit the stated total, even when missing, so it can be used to count the form's rows.
    stated_total = F.coalesce(
        _null_if_unparseable(layouts.SEWAGE_TOTAL_COLUMN), F.lit("0")
    )
    cells_df = (
        reports_df.withColumns(
            layouts.parse_layout_and_year("source_file", DEFAULTS.tri.layouts)
        )
        .where(F.col("layout") == layouts.DETAILED_SEWAGE_LAYOUT.name)
        .where(F.col("file_year") >= layouts.FIRST_DETAIL_YEAR)
        .select(
            "document_id",
            "units",
            F.posexplode(F.array(stated_total, *layouts.SEWAGE_DETAIL_COLUMNS)),
        )
        .where(
            (F.col("pos") == 0)
            | ((F.col("col") != "0") & _null_if_unparseable("col").isNotNull())
        )
    )

    def compute_results(
        stated: Decimal, detailed: Decimal, excess: Decimal, rows: int
    ) -> tuple:
        return rows, float(stated), float(detailed), float(excess), excess != 0

    form_totals_df = add_up_parts(
        explode_decimal_parts(cells_df, "col"),
        ["document_id", "units"],
        amounts={
            "stated": F.expr("if(pos = 0, digits, 0)"),
            "detailed": F.expr("if(pos = 0, 0, digits)"),
            "excess": F.expr("if(pos = 0, -digits, digits)"),
        },
        counts={"rows": F.expr("int(pos = 0 AND part_no = 0)")},
        results={
            "report_rows": F.col("rows"),
            "stated_total": F.col("stated").cast("double"),
            "detail_total": F.col("detailed").cast("double"),
            "difference": F.col("excess").cast("double"),
            "differs": F.col("excess") != 0,
        },
        results_in_python=compute_results,
    )
    return form_totals_df.where("differs").drop("differs")


def _null_if_unparseable(col_name: str) -> Column:
    return F.when(parse_number(col_name).isNotNull(), F.col(col_name))


def find_ambiguous_sector_codes(
    reports: RegisterReports, concordance: DataFrame
) -> DataFrame:
    """Find reported sector codes that map to different current codes depending on the edition.

    The harmonisers resolve a reused code with its oldest edition, regardless of the reporting year.
    """
    join_keys = ["classification", "code"]

    def get_mapping(edition: str) -> DataFrame:
        mapping_df = edition_mapping(concordance, prefer=edition)
        return mapping_df.select(
            *join_keys, F.col("mapped_code").alias(f"{edition}_reading")
        )

    report_dfs = {
        TRI.classification: reports.tri_reports,
        NPRI.classification: reports.npri_reports,
    }
    reported_codes_df = (
        union_with_source_tag(report_dfs, "classification")
        .groupBy("classification", F.col("national_sector_code").alias("code"))
        .agg(
            F.count("*").alias("report_rows"),
            F.min("reporting_year").alias("first_year"),
            F.max("reporting_year").alias("last_year"),
        )
    )
    mapped_df = reported_codes_df.join(get_mapping("oldest"), join_keys).join(
        get_mapping("newest"), join_keys
    )
    return mapped_df.where("oldest_reading <> newest_reading")
