"""Normalise common-schema records into the 14 warehouse tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from wastetrail.operators.joins import Lookup, join_lookups
from wastetrail.parallel import run_in_parallel
from wastetrail.sources.inputs import CodeLists
from wastetrail.standardise.codes_in_use import DistinctCodes
from wastetrail.standardise.conform import (
    build_class_lookup,
    assign_record_ids,
    with_register,
)
from wastetrail.standardise.sectors import standardise_sectors
from wastetrail.standardise.substances import SUBSTANCE_KEY, standardise_substances
from wastetrail.storage.scratch import snapshot_from_stored, snapshot
from wastetrail.warehouse import dimensions
from wastetrail.warehouse.dimensions import FACILITY_KEY, Dimension
from wastetrail.warehouse.model import FACT_TABLE, TABLES


class _Dimensions(NamedTuple):
    sectors: Dimension
    facilities: Dimension
    substances: Dimension
    categories: Dimension
    classes: Dimension
    registers: Dimension

    def tables(self) -> dict[str, DataFrame]:
        return {name: df for dimension in self for name, df in dimension.tables.items()}


def normalise_staged(records: DataFrame, code_lists: CodeLists) -> dict[str, DataFrame]:
    """Standardise staged records and normalise them into the warehouse tables."""
    projected_df = records.drop("landed_at", "national_substance_name", "cas_number")
    return normalise(projected_df, *_build_mappings(records, code_lists), code_lists)


def build_dimension_tables(
    records: DataFrame, code_lists: CodeLists
) -> dict[str, DataFrame]:
    """Build only the dimension tables of ``normalise_staged``, without sorting the records."""
    return _build_dimensions(
        records, *_build_mappings(records, code_lists), code_lists
    ).tables()


def normalise(
    records: DataFrame,
    sector_map: DataFrame,
    substance_map: DataFrame,
    code_lists: CodeLists,
    distinct_codes: DistinctCodes | None = None,
) -> dict[str, DataFrame]:
    """Return the warehouse tables by name. Unmatched records are kept with a null foreign key.

    Records are assigned a transfer_record_id unless they already have that column. If
    ``distinct_codes`` is provided, the dimensions are built without scanning the records.
    """
    records_with_ids, dims = run_in_parallel(
        records.sparkSession,
        lambda: (
            records
            if "transfer_record_id" in records.columns
            else assign_record_ids(records)
        ),
        lambda: _build_dimensions(
            records, sector_map, substance_map, code_lists, distinct_codes
        ),
    )
    substance_keys = dims.substances.members.select(
        *SUBSTANCE_KEY, "national_generic_substance_id"
    )
    fact_df = join_lookups(
        with_register(records_with_ids),
        build_class_lookup(dims.classes.members),
        Lookup(substance_keys, SUBSTANCE_KEY),
        dimensions.build_sector_key_lookup(dims.sectors),
        # Join facilities last: this lookup grows with the data, so any shuffle gets narrow rows.
        Lookup(snapshot_from_stored(dims.facilities.members), FACILITY_KEY),
    )
    return {FACT_TABLE: fact_df.select(*TABLES[FACT_TABLE]), **dims.tables()}


def _build_mappings(
    records: DataFrame, code_lists: CodeLists
) -> tuple[DataFrame, DataFrame]:
    return (
        standardise_sectors(records, code_lists.sector_concordance),
        standardise_substances(
            records, code_lists.substance_crosswalk, code_lists.substance_registry
        ),
    )


def _build_dimensions(
    records: DataFrame,
    sector_map: DataFrame,
    substance_map: DataFrame,
    code_lists: CodeLists,
    distinct_codes: DistinctCodes | None = None,
) -> _Dimensions:
    spark = records.sparkSession
    facility_codes_df, class_codes_df = (
        (distinct_codes.places(), distinct_codes.classes())
        if distinct_codes
        else (records, records)
    )

    def build_sector_and_facility_dims() -> tuple[Dimension, Dimension]:
        sector_dim = dimensions.build_sector_dimension(sector_map)
        return sector_dim, dimensions.facility_dimension(facility_codes_df, sector_dim)

    def build_substance_and_category_dims() -> list[Dimension]:
        materialised_substance_map = snapshot(substance_map).rows
        return run_in_parallel(
            spark,
            lambda: dimensions.build_substance_dimension(materialised_substance_map),
            lambda: dimensions.build_category_dimension(
                code_lists.category_members, materialised_substance_map
            ),
        )

    sector_facility_dims, substance_category_dims, class_dim = run_in_parallel(
        spark,
        build_sector_and_facility_dims,
        build_substance_and_category_dims,
        lambda: dimensions.class_dimension(class_codes_df, code_lists.class_crosswalk),
    )
    return _Dimensions(
        *sector_facility_dims,
        *substance_category_dims,
        class_dim,
        dimensions.register_dimension(class_codes_df),
    )
