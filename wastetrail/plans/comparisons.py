"""Measure the impact of a configuration change or a new delivery on the harmonised records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import Configuration
from wastetrail.functions.numbers import to_decimal_kg, kg_or_zero
from wastetrail.harmonise.tri_totals import compute_release_totals
from wastetrail.operators.joins import join_lookup
from wastetrail.operators.reshape import union_by_name, union_with_source_tag
from wastetrail.operators.spreading import plan_yearly_partitions
from wastetrail.parallel import run_in_parallel
from wastetrail.plans.extract import extract_tables, read_extracted_reports
from wastetrail.plans.transform import (
    PrecomputedInputs,
    harmonise_registers,
    read_harmonised_records,
)
from wastetrail.registers import NPI, NPRI, RECORD_COLUMNS, TRI
from wastetrail.sources.inputs import RegisterReports
from wastetrail.standardise.vintages import get_sector_successors
from wastetrail.storage.scratch import snapshot
from wastetrail.storage.workspace import Run, StageOutput

_TEXT_COLUMNS = (
    "country",
    "national_substance_id",
    "national_substance_name",
    "cas_number",
    "national_transfer_class_name",
)


def compare_configurations(
    landed: DataFrame,
    registry: DataFrame,
    concordance: DataFrame,
    configurations: Mapping[str, Configuration],
    run: Run,
) -> DataFrame:
    """Return each configuration's record count and total kg by country, year, class and score.

    Each configuration is extracted and harmonised in a child workspace named after it, with a
    separate quarantine.
    """

    def build_records(name: str) -> DataFrame:
        child_run = run.child(name)
        extract_tables(landed, child_run, configurations[name])
        reports = read_extracted_reports(child_run.workspace)
        harmonise_registers(
            reports, registry, concordance, child_run, configurations[name]
        )
        return read_harmonised_records(child_run.workspace)

    record_dfs = run_in_parallel(
        landed.sparkSession, *(partial(build_records, n) for n in configurations)
    )
    count_aggs, mass_aggs = [], []
    for name in configurations:
        matches_config = F.col("configuration") == name
        count_aggs.append(F.count_if(matches_config).alias(f"{name}_records"))
        mass_aggs.append(
            kg_or_zero(F.sum(F.when(matches_config, to_decimal_kg()))).alias(
                f"{name}_kg"
            )
        )
    return (
        union_with_source_tag(dict(zip(configurations, record_dfs)), "configuration")
        .groupBy(
            "country",
            "reporting_year",
            "national_transfer_class_name",
            "reliability_score",
        )
        .agg(*count_aggs, *mass_aggs)
    )


def compare_releases(
    reports: RegisterReports,
    registry: DataFrame,
    concordance: DataFrame,
    delivery_start: datetime,
    run: Run,
) -> DataFrame:
    """Return records whose count changes when rows landed since ``delivery_start`` are included.

    The cause is 'reported' if the delivery has a row for that facility and year, and 'restated' if
    it only changed the evidence for an imputed class, a filled sector or a CAS number. Australian
    records don't depend on other records, so their cause is always 'reported'.
    """
    is_delivered = F.col("landed_at") >= F.lit(delivery_start)
    previous_reports = replace(
        reports,
        tri_reports=reports.tri_reports.where(~is_delivered),
        npri_reports=reports.npri_reports.where(~is_delivered),
        npi_transfers=reports.npi_transfers.where(~is_delivered),
    )
    releases = {"before": previous_reports, "after": reports}

    def harmonise_releases() -> None:
        spark = registry.sparkSession
        totals, *successors = run_in_parallel(
            spark,
            lambda: compute_release_totals(reports.tri_reports, earlier=~is_delivered),
            lambda: get_sector_successors(concordance, TRI.classification),
            lambda: get_sector_successors(concordance, NPRI.classification),
        )

        def harmonise_release(name: str, tri_totals: StageOutput) -> None:
            child_run = run.child(name)
            precomputed = PrecomputedInputs(tri_totals, *successors)
            harmonise_registers(
                releases[name], registry, concordance, child_run, prepared=precomputed
            )

        run_in_parallel(
            spark,
            *(
                partial(harmonise_release, *release)
                for release in zip(releases, totals)
            ),
        )

    # Wrap both releases in an outer step so the totals stay available until both are published.
    run.step("harmonise_releases", harmonise_releases)
    record_dfs = [
        read_harmonised_records(run.workspace.child(name)) for name in releases
    ]
    changes_df = _diff_records(*record_dfs)
    join_keys = ["country", "national_facility_id", "reporting_year"]
    raw_dfs = {TRI.country: reports.tri_reports, NPRI.country: reports.npri_reports}
    delivered_df = (
        union_with_source_tag(raw_dfs, "country")
        .where(is_delivered)
        .select(*join_keys)
        .distinct()
    )
    flagged_df = join_lookup(
        changes_df, delivered_df.withColumn("delivered", F.lit(True)), join_keys
    )
    is_reported = F.col("delivered") | (F.col("country") == NPI.country)
    cause = F.when(is_reported, "reported").otherwise("restated")
    return flagged_df.select(*changes_df.columns, cause.alias("cause"))


def _diff_records(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the distinct records whose ``copies_before`` and ``copies_after`` differ.

    Both releases are shuffled in full. To reduce the shuffle size, text columns from code lists are
    dictionary-encoded, and each facility's records are co-located so that they compress well.
    """
    records_df = union_by_name(
        [
            before_df.selectExpr("*", "false AS new"),
            after_df.selectExpr("*", "true AS new"),
        ]
    )
    dictionary_df = snapshot(
        records_df.select(*_TEXT_COLUMNS)
        .distinct()
        .withColumn("wording", F.monotonically_increasing_id())
    )
    # A delivery never shrinks a facility-year, so twice the later release bounds the combined size.
    partition_plan = plan_yearly_partitions(
        after_df, "reporting_year", "national_facility_id", weight=2
    )
    changes_df = (
        partition_plan.gather(
            join_lookup(
                records_df, dictionary_df, _TEXT_COLUMNS, "inner", null_safe=True
            )
        )
        .groupBy(
            "slice",
            "wording",
            *(name for name in RECORD_COLUMNS if name not in _TEXT_COLUMNS),
        )
        .agg(
            F.expr("count_if(NOT new) AS copies_before"),
            F.expr("count_if(new) AS copies_after"),
        )
        .where("copies_before <> copies_after")
    )
    decoded_df = join_lookup(changes_df, dictionary_df, ["wording"], "inner")
    return decoded_df.select(*RECORD_COLUMNS, "copies_before", "copies_after")
