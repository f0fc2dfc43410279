"""Seven synthetic records and their code lists, small enough to verify every result by hand."""

from __future__ import annotations

from datetime import UTC, datetime

from wastetrail.registers import RECORD_COLUMNS

PUBLISHED, DELIVERED = (datetime(year, 1, 1, tzinfo=UTC) for year in (2019, 2020))


def named(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "staged_records": named(
        " ".join([*RECORD_COLUMNS, "landed_at"]),
        (
            2018,
            "9",
            300,
            "50",
            "FORMALIN",
            "burning",
            10.0,
            1,
            "50-00-0",
            "USA",
            DELIVERED,
        ),
        (
            2019,
            "9",
            300,
            "50",
            "Formol",
            "incineration",
            30.0,
            2,
            None,
            "USA",
            PUBLISHED,
        ),
        (
            2019,
            "9",
            300,
            "NA",
            "Zinc salts",
            "Recycled",
            0.1,
            3,
            None,
            "CAN",
            PUBLISHED,
        ),
        (
            2019,
            "10",
            1000,
            "7",
            "Méth'anal\\\n",
            "Reuse",
            0.2,
            4,
            "50-00-0",
            "AUS",
            DELIVERED,
        ),
        (2019, "10", 40, "100", "mystery", "unlisted", None, 5, None, "USA", DELIVERED),
        (
            2019,
            "10",
            300,
            "50",
            "FORMALIN",
            "incineration",
            100.0,
            1,
            "50-00-0",
            "USA",
            PUBLISHED,
        ),
        (2017, "11", None, "100", "mystery", None, 5.0, 5, None, "USA", DELIVERED),
    ),
    "sector_concordance": named(
        "kind classification from_code from_title to_code",
        ("division", "ISIC", "20", "Chemicals", "C"),
        ("division", "ISIC", "7", "Mining", "B"),
        ("isic", "USA_NAICS", "300", "paints", "2022"),
        ("isic", "CAN_NAICS", "300", "ORES", "0710"),
        ("isic", "ANZSIC", "1000", "soap", "2023"),
    ),
    "class_crosswalk": named(
        "register national_transfer_class_id national_transfer_class_name "
        "national_generic_transfer_class_id generic_transfer_class_id generic_transfer_class_name "
        "hierarchy_name",
        ("TRI", "M50", "incineration", 11, "G1", "Destruction", "Treatment"),
        ("TRI", "M50", "burning", 12, "G1", "Burning", "Treatment"),
        ("NPRI", "9", "Recycled", 13, "G2", "Recycling", "Recycling"),
        ("NPI", "10", "Reuse", 14, "G2", "Recycling", "Recycling"),
        ("TRI", "M99", "recovery", 15, "G2", "Recycling", "Recycling"),
    ),
    "substance_registry": named(
        "cas_number systematic_name", ("50-00-0", "Formaldehyde")
    ),
    "substance_crosswalk": named(
        "register national_substance_name generic_substance_id generic_substance_name",
        ("NPRI", "Zinc salts", "ZN", "Zinc"),
    ),
    "category_members": named(
        "generic_substance_id chemical_in_category_cas chemical_in_category_name",
        ("PB", "10-2", "in a group that nobody reports"),
        ("ZN", "7-1", None),
        ("ZN", "10-2", "oxide"),
        ("ZN", "7-1", "named too late"),
        ("ZN", None, "no number"),
    ),
}
