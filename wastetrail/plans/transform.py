"""Transform stage: build the 14 normalised tables from the raw tables of the three registers.

Each step reads the previous step's published output, so any step can also run on its own.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.configuration import DEFAULTS, Configuration
from wastetrail.harmonise import npi, npri, tri
from wastetrail.operators.numbering import with_row_numbers
from wastetrail.operators.reshape import union_by_name
from wastetrail.registers import RECORD_COLUMNS
from wastetrail.sources.inputs import CodeLists, RegisterReports
from wastetrail.standardise import sectors, substances
from wastetrail.standardise.codes_in_use import DistinctCodes
from wastetrail.storage.scratch import Snapshot
from wastetrail.storage.workspace import Run, StageOutput, Workspace
from wastetrail.warehouse.normalise import normalise

COMMON_RECORDS = "common_records"

# Length of the facility ID prefix used to split each country and year into ranges for sorting.
_FACILITY_PREFIX_LENGTH = 3


class PrecomputedInputs(NamedTuple):
    """Intermediate results for the harmonisers to reuse. Any left as None are computed."""

    tri_totals: StageOutput | None = None
    tri_successors: Snapshot | None = None
    npri_successors: Snapshot | None = None


def run_transform(
    reports: RegisterReports,
    code_lists: CodeLists,
    run: Run,
    configuration: Configuration = DEFAULTS,
) -> None:
    """Harmonise, combine, standardise and normalise, skipping steps this run has completed."""
    workspace = run.workspace
    registry = code_lists.substance_registry
    concordance = code_lists.sector_concordance
    harmonise_registers(reports, registry, concordance, run, configuration)
    run.step("combine", lambda: combine_records(workspace))
    codes = DistinctCodes(workspace.read(COMMON_RECORDS))
    run.step("standardise", lambda: standardise_records(code_lists, workspace, codes))
    run.step("normalise", lambda: normalise_records(code_lists, workspace, codes))


def harmonise_registers(
    reports: RegisterReports,
    registry: DataFrame,
    concordance: DataFrame,
    run: Run,
    configuration: Configuration = DEFAULTS,
    prepared: PrecomputedInputs | None = None,
) -> None:
    """Harmonise and publish each register's records in three parallel steps."""
    tri_totals, tri_successors, npri_successors = prepared or PrecomputedInputs()
    harmonisers = {
        tri.TABLE: lambda: tri.harmonise_tri(
            reports.tri_reports,
            registry,
            concordance,
            configuration.tri,
            tri_totals,
            tri_successors,
        ),
        npri.TABLE: lambda: npri.harmonise_npri(
            reports.npri_reports, concordance, configuration.npri, npri_successors
        ),
        npi.TABLE: lambda: npi.harmonise_npi(
            reports.npi_transfers, reports.npi_substances, configuration.npi
        ),
    }

    def harmonise_and_publish(table: str) -> None:
        harmonisers[table]().publish(run.workspace)

    run.steps(
        {
            f"harmonise_{table}": partial(harmonise_and_publish, table)
            for table in harmonisers
        }
    )


def read_harmonised_records(workspace: Workspace) -> DataFrame:
    """Read and union the published records of all three registers."""
    return union_by_name(
        workspace.read(table) for table in (npi.TABLE, npri.TABLE, tri.TABLE)
    )


def combine_records(workspace: Workspace) -> None:
    """Publish the union of all records with a deterministic ``line_id``, ordered by their values."""
    records_df = read_harmonised_records(workspace)
    sort_order = [
        F.asc_nulls_last(name) for name in dict.fromkeys(["country", *RECORD_COLUMNS])
    ]
    # The tiebreaker lets duplicate rows span partitions. File input keeps it stable across retries.
    tiebreak_df = records_df.withColumn("copy", F.monotonically_increasing_id())
    facility_prefix = F.substring("national_facility_id", 1, _FACILITY_PREFIX_LENGTH)
    range_keys = [F.col("country"), F.col("reporting_year"), facility_prefix]
    numbered_df = with_row_numbers(
        tiebreak_df, [*sort_order, "copy"], "line_id", range_keys
    ).drop("copy")
    workspace.publish(COMMON_RECORDS, numbered_df)


def standardise_records(
    code_lists: CodeLists, workspace: Workspace, codes: DistinctCodes | None = None
) -> None:
    """Publish the sector and substance mappings for the combined records."""
    codes = codes or DistinctCodes(workspace.read(COMMON_RECORDS))
    workspace.publish_all(
        {
            sectors.SECTOR_MAP_TABLE: sectors.standardise_sectors(
                codes.places(), code_lists.sector_concordance
            ),
            substances.SUBSTANCE_MAP_TABLE: substances.standardise_substances(
                codes.spellings(),
                code_lists.substance_crosswalk,
                code_lists.substance_registry,
            ),
        }
    )


def normalise_records(
    code_lists: CodeLists, workspace: Workspace, codes: DistinctCodes | None = None
) -> None:
    """Publish the 14 tables, keying records by ``line_id``, which is gapless and in country order."""
    records_df = workspace.read(COMMON_RECORDS).withColumn(
        "transfer_record_id", F.col("line_id")
    )
    mappings = workspace.read(sectors.SECTOR_MAP_TABLE), workspace.read(
        substances.SUBSTANCE_MAP_TABLE
    )
    workspace.publish_all(
        normalise(records_df, *mappings, code_lists, codes or DistinctCodes(records_df))
    )
