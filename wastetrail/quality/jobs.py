"""Data quality jobs for the inputs, the staged records and the denormalised fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wastetrail.quality import profile, raw, records
from wastetrail.sources.inputs import CodeLists, RegisterReports, read_input
from wastetrail.standardise.conform import with_generic_codes


def raw_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows of each register by outcome: kept, or the reason they were dropped."""
    return raw.reconcile_raw_rows(RegisterReports.read(spark, data_dir))


def input_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and orphan keys in the raw reports and code lists."""
    reports = RegisterReports.read(spark, data_dir)
    code_lists = CodeLists.read(spark, data_dir)
    return raw.check_input_keys(reports, code_lists)


def potw_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find US forms from 2018 onwards whose sewage total differs from the sum of its details."""
    return raw.check_sewage_totals(read_input(spark, data_dir, "tri_reports"))


def sector_vintage_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reported industry codes that two editions map to different current codes."""
    concordance = read_input(spark, data_dir, "sector_concordance")
    return raw.find_ambiguous_sector_codes(
        RegisterReports.read(spark, data_dir), concordance
    )


def crosswalk_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List national codes that have no crosswalk mapping, with record counts and total mass."""
    staged_df = read_input(spark, data_dir, "staged_records")
    return records.find_unmapped_values(
        with_generic_codes(staged_df, CodeLists.read(spark, data_dir))
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that were staged more than once."""
    return records.find_duplicate_records(read_input(spark, data_dir, "staged_records"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts that are outliers for their facility, such as those caused by unit errors."""
    return records.find_amount_outliers(read_input(spark, data_dir, "staged_records"))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the legacy class imputation against records whose class is known."""
    return records.backtest_imputation(read_input(spark, data_dir, "staged_records"))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the denormalised fact table, including its range of years."""
    return profile.profile_columns(read_input(spark, data_dir, "transfer_facts"))
