"""Layouts of the yearly US files: field positions and the years each layout applies to."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastetrail.functions.codes import translate
from wastetrail.functions.text import regexp_extract_or_null

# The amount columns in file order. Each is named after its transfer class.
DISPOSAL_COLUMNS = (
    "storage_only",
    "solidify_metals",
    "wastewater_metals",
    "solidify_metal_compounds",
    "wastewater_metal_compounds",
    "injection",
    "injection_class_1",
    "injection_class_2_5",
    "landfill_or_impoundment",
    "impoundment",
    "impoundment_rcra",
    "impoundment_other",
    "landfill_other",
    "landfill_rcra",
    "land_treatment",
    "land_other",
    "management_other",
    "broker_disposal",
    "disposal_unknown",
)
RECYCLING_COLUMNS = (
    "solvent_recovery",
    "metal_recovery",
    "reuse_other",
    "acid_regeneration",
    "broker_recycling",
)
ENERGY_RECOVERY_COLUMNS = ("energy_recovery", "broker_energy")
TREATMENT_COLUMNS = (
    "solidify_nonmetals",
    "incineration",
    "incineration_low_fuel",
    "wastewater_nonmetals",
    "treatment_other",
    "broker_treatment",
)
SEWAGE_TOTAL_COLUMN = "potw_total"
SEWAGE_DETAIL_COLUMNS = (
    "potw_streams",
    "potw_other_activities",
    "potw_air",
    "potw_sludge_disposal",
    "potw_sludge_burnt_metals",
    "potw_sludge_farmland",
    "potw_unknown_disposal",
    "potw_unknown_treatment",
    "potw_sludge_burnt_nonmetals",
    "potw_estimated",
)
MAIN_AMOUNT_COLUMNS = (
    *DISPOSAL_COLUMNS,
    *RECYCLING_COLUMNS,
    *ENERGY_RECOVERY_COLUMNS,
    *TREATMENT_COLUMNS,
)
AMOUNT_COLUMNS = (*MAIN_AMOUNT_COLUMNS, SEWAGE_TOTAL_COLUMN, *SEWAGE_DETAIL_COLUMNS)

# Each amount column is immediately followed by its basis-of-estimate code.
BASIS_COLUMNS = {amount: f"{amount}_basis" for amount in AMOUNT_COLUMNS}
AMOUNT_AND_BASIS_COLUMNS = tuple(
    name for pair in BASIS_COLUMNS.items() for name in pair
)

IDENTITY_COLUMNS = (
    "national_facility_id",
    "national_substance_id",
    "national_substance_name",
    "units",
    "reporting_year",
    "national_sector_code",
)

# From this year on, the sewage detail columns are read instead of the total.
FIRST_DETAIL_YEAR = 2018


@dataclass(frozen=True)
class Layout:
    """A file layout with zero-based ``positions`` and ``width`` fields per complete line."""

    name: str
    width: int
    positions: Mapping[str, int]
    first_year: int = 0
    last_year: int = 9999

    @property
    def is_main(self) -> bool:
        """Whether files with this layout contain the main reports rather than sewage reports."""
        return any(name in self.positions for name in MAIN_AMOUNT_COLUMNS)

    def updated(
        self, positions: Mapping[str, int] | None = None, **changes: int
    ) -> Layout:
        """Return a copy with the given overrides. Moving an amount also moves its basis column."""
        overrides = dict(positions or {})
        if unknown := overrides.keys() - {*IDENTITY_COLUMNS, *AMOUNT_AND_BASIS_COLUMNS}:
            raise ValueError(
                f"the US files have no column {', '.join(sorted(unknown))}"
            )
        amount_overrides = {
            name: pos for name, pos in overrides.items() if name in BASIS_COLUMNS
        }
        merged = {
            **self.positions,
            **_amount_positions(amount_overrides, amount_overrides.values()),
            **overrides,
        }
        layout = replace(self, positions=merged, **changes)
        if not merged or not all(0 <= pos < layout.width for pos in merged.values()):
            raise ValueError(
                f"layout {self.name} needs positions that lie within its width"
            )
        return layout


def _identity_positions(year_at: int, sector_at: int) -> dict[str, int]:
    return dict(zip(IDENTITY_COLUMNS, (1, 3, 4, 8, year_at, sector_at), strict=True))


def _amount_positions(
    columns: Iterable[str], positions: Iterable[int]
) -> dict[str, int]:
    column_positions = {}
    for column, position in zip(columns, positions, strict=True):
        column_positions |= {column: position, BASIS_COLUMNS[column]: position + 1}
    return column_positions


MAIN_LAYOUT = Layout(
    "3a",
    width=170,
    positions=_identity_positions(year_at=29, sector_at=56)
    | _amount_positions(DISPOSAL_COLUMNS, range(102, 139, 2))
    | _amount_positions(RECYCLING_COLUMNS, range(141, 150, 2))
    | _amount_positions(ENERGY_RECOVERY_COLUMNS, (152, 154))
    | _amount_positions(TREATMENT_COLUMNS, range(157, 168, 2)),
)
SEWAGE_LAYOUT = Layout(
    "3b",
    width=122,
    positions=_identity_positions(year_at=29, sector_at=56)
    | _amount_positions([SEWAGE_TOTAL_COLUMN], [90]),
    last_year=2010,
)
DETAILED_SEWAGE_LAYOUT = Layout(
    "3c",
    width=106,
    positions=_identity_positions(year_at=12, sector_at=39)
    | _amount_positions([SEWAGE_TOTAL_COLUMN], [80])
    | _amount_positions(SEWAGE_DETAIL_COLUMNS, (*range(82, 95, 2), 99, 101, 103)),
    first_year=2011,
)
LAYOUTS = (MAIN_LAYOUT, SEWAGE_LAYOUT, DETAILED_SEWAGE_LAYOUT)


def parse_layout_and_year(
    file_name: Column | str, layouts: Mapping[str, Layout]
) -> dict[str, Column]:
    """The columns layout and file_year of a name like US_3a_2019.txt; null for other names."""
    pattern = rf"^US_({'|'.join(map(re.escape, layouts))})_([0-9]{{4}})\.txt\z"
    return {
        "layout": regexp_extract_or_null(file_name, pattern, 1),
        "file_year": regexp_extract_or_null(file_name, pattern, 2).try_cast("int"),
    }


def is_layout_valid_for_year(layouts: Mapping[str, Layout]) -> Column:
    """Return whether ``layout`` is a known layout whose year range includes ``file_year``."""
    first_year = translate(
        "layout", {name: layout.first_year for name, layout in layouts.items()}
    )
    last_year = translate(
        "layout", {name: layout.last_year for name, layout in layouts.items()}
    )
    return F.coalesce(F.col("file_year").between(first_year, last_year), F.lit(False))
