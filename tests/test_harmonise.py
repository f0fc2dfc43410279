"""Edge-case tests for the TRI, NPRI and NPI harmonisers, using small synthetic reports."""

import random
from fractions import Fraction

import pytest

from tests.support import (
    create_df,
    collect_rows,
    stopped_before_publishing,
    table,
    collect_values,
)
from wastetrail.harmonise import (
    cas_lookup,
    legacy_class,
    npi,
    npri,
    stage_files,
    tri,
    tri_cells,
)
from wastetrail.harmonise.tri_totals import yearly_totals
from wastetrail.registers import RECORD_COLUMNS

FACILITY = "national_facility_id"
SECTOR = "national_sector_code"
SUBSTANCE = "national_substance_id"
NAME = "national_substance_name"
CLASS = "national_transfer_class_name"
AMOUNT = "transfer_amount_kg"
YEAR = "reporting_year"
DEFAULT_KEY = {YEAR: 2000, FACILITY: "f", SECTOR: 111111, SUBSTANCE: "50", NAME: "name"}


def tri_reports(spark, *rows):
    return table(
        spark,
        "tri_reports",
        rows,
        source_file="US_3a_2000.txt",
        units="Grams",
        **DEFAULT_KEY,
    )


def make_sector_concordance(spark, classification, from_code, to_code):
    mapping = {
        "kind": "vintage",
        "from_year": 2012,
        "from_code": str(from_code),
        "to_code": str(to_code),
    }
    return table(spark, "sector_concordance", [mapping], classification=classification)


def test_potw_file_requires_valid_year_and_matching_main_file(spark):
    names = [
        "3a_2010",
        "3b_2010",
        "3c_2010",
        "3a_2011",
        "3b_2011",
        "3c_2012",
        "3d_2010",
    ]
    reports = tri_reports(spark, *({"source_file": f"US_{name}.txt"} for name in names))
    inventory = tri_cells.build_file_inventory(reports)
    assert collect_rows(inventory, "file_year", "layout", "used", "year_complete") == [
        (None, None, False, False),
        (2010, "3a", True, True),
        (2010, "3b", True, True),
        (2010, "3c", False, True),
        (2011, "3a", True, False),
        (2011, "3b", False, False),
        (2012, "3c", False, False),
    ]


def test_zero_amount_is_kept_only_with_basis_in_nonzero_column(spark):
    all_zero = {"injection": "0.0", "injection_basis": "M"}
    reports = tri_reports(
        spark,
        {**all_zero, "storage_only": "0", "storage_only_basis": " M1\t"},
        {**all_zero, "storage_only": "0", "storage_only_basis": "X"},
        {**all_zero, "storage_only": "0", "storage_only_basis": "m"},
        {
            **all_zero,
            "land_other": " 2.5E1 ",
            "land_other_basis": "  ",
            "reuse_other": "1,200",
        },
        {SUBSTANCE: "MIXTURE", "injection": "9"},
    )
    transfers = tri_cells.unpivot_transfers(reports, [])
    assert collect_rows(transfers, CLASS, "amount", "basis") == [
        ("land_other", 25.0, ""),
        ("storage_only", 0.0, "M1"),
    ]
    column_stats = {
        row[1]: row[2:]
        for row in collect_rows(tri_cells.profile_amount_columns(reports))
    }
    assert len(column_stats) == 32
    assert column_stats["injection"] == (4, 0, 0, 4, True)
    assert column_stats["storage_only"] == (4, 1, 0, 3, False)
    assert column_stats["reuse_other"] == (4, 4, 1, 0, True)


def test_potw_detail_columns_replace_total_from_2018(spark):
    amounts = {"potw_total": "100", "potw_air": "1", "potw_streams": "2"}
    names = ["3a_2017", "3c_2017", "3a_2018", "3c_2018"]
    reports = tri_reports(
        spark, *({"source_file": f"US_{name}.txt", **amounts} for name in names)
    )
    transfers = tri_cells.unpivot_transfers(reports, ["source_file"])
    assert collect_rows(transfers, "source_file", CLASS, "amount") == [
        ("US_3c_2017.txt", "potw_total", 100.0),
        ("US_3c_2018.txt", "potw_total", 1.0),
        ("US_3c_2018.txt", "potw_total", 2.0),
    ]


def test_totals_are_weighted_and_rounded_half_even(spark):
    def make_row(facility, amount, basis=None, **overrides):
        return {
            FACILITY: facility,
            "storage_only": amount,
            "storage_only_basis": basis,
            **overrides,
        }

    totals = yearly_totals(
        tri_reports(
            spark,
            *(make_row("cancels", "70", "M"), make_row("cancels", "-70", "E")),
            *(
                make_row("padded", "10"),
                make_row("padded", "10", **{SUBSTANCE: "0050"}),
            ),
            make_row("pounds", "1000", "?", units="POUNDS"),
            *(make_row("tie down", "62.5", "E"), make_row("tie down", "62.5", "C")),
            *(make_row("tie up", "67.5", "C"), make_row("tie up", "67.5", "O")),
            *(make_row("weighted", "900", "M2"), make_row("weighted", "100")),
            *[make_row("bad units", "1", units="Pounds ")] * 2,
            *(make_row("x huge", "2E18"), make_row("x huge", "1000")),
            *(make_row("y tiny", "4E-11", "M"), make_row("y tiny", "1E-12")),
            *(make_row("z tie broken", "125"), make_row("z tie broken", "1E-99999")),
            make_row("beyond a double", "1E400"),
            make_row(None, "1", units=None),
        )
    )
    assert collect_rows(
        totals.rows, FACILITY, SUBSTANCE, AMOUNT, "reliability_score"
    ) == [
        ("cancels", "50", 0.0, 2),
        ("padded", "50", 0.01, 5),
        ("padded", "50", 0.01, 5),
        ("pounds", "50", 453.59, 5),
        ("tie down", "50", 0.12, 2),
        ("tie up", "50", 0.14, 4),
        ("weighted", "50", 1.0, 1),
        ("x huge", "50", 2_000_000_000_000_001.0, 5),
        ("y tiny", "50", 0.0, 1),
        ("z tie broken", "50", 0.13, 5),
    ]
    assert collect_rows(totals.quarantine, "reason", "copies") == [("unknown_units", 2)]


def test_totals_match_exact_arithmetic_at_any_magnitude(spark, as_if_large):
    rng = random.Random(1)
    scores = {"M": 1, "C": 3, None: 5}

    def random_amount():
        digits = str(rng.randrange(10 ** rng.choice([2, 8, 30])))
        point = rng.randint(0, len(digits))
        exponent = rng.choice(["", "", "e-25", "E+2", "e31"])
        return (
            f" {rng.choice(['', '+', '-'])}{digits[:point]}.{digits[point:]}{exponent}"
        )

    transfers = {
        f"{n:03}": [(random_amount(), basis) for basis in scores][: 1 + n % 3]
        for n in range(200)
    }
    expected = []
    for facility, cells in transfers.items():
        if grams := sum(Fraction(text) for text, _ in cells):
            score = round(
                sum(Fraction(text) * scores[basis] for text, basis in cells) / grams
            )
            expected.append((facility, float(round(grams / 1000, 2)), score))
    rows = [
        {FACILITY: facility, "storage_only": text, "storage_only_basis": basis}
        for facility, *_ in expected
        for text, basis in transfers[facility]
    ]
    totals = yearly_totals(tri_reports(spark, *rows)).rows
    assert collect_rows(totals, FACILITY, AMOUNT, "reliability_score") == expected


def test_npri_quantities_avoid_double_rounding(spark):
    expected = {
        (2.6650000000000005, "kg"): 2.67,
        (0.125000000000001, "kg"): 0.13,
        (2.665, "kg"): 2.66,
        (-0.135, "kg"): -0.14,
        (5.000000000000001e-6, "tonnes"): 0.01,
        (5e-6, "tonnes"): 0.0,
        (12345675.0, "grams"): 12345.68,
        (1e-300, "grams"): 0.0,
        (1.1e300, "tonnes"): 1.1e303,
        (None, "kg"): None,
    }
    rows = [
        {YEAR: n, "quantity": q, "units": units}
        for n, (q, units) in enumerate(expected)
    ]
    reports = table(spark, "npri_reports", rows, **DEFAULT_KEY)
    records = npri.harmonise_npri(reports, table(spark, "sector_concordance", [])).rows
    assert collect_rows(records, YEAR, AMOUNT) == list(enumerate(expected.values()))


def test_cas_lookup_accepts_id_match_with_null_cas_number(spark):
    reported = [("01", "a", 1), ("2", "z", 1), ("2", "a", 2), ("3", "A", 1)]
    registry = table(
        spark,
        "substance_registry",
        [
            {
                "alt_id": "2",
                "alt_id_type": "7",
                "substance_name": "a",
                "cas_number": "1-11-1",
            },
            {"alt_id": "1", "alt_id_type": "22"},
            {
                "alt_id": "1",
                "alt_id_type": "22",
                "substance_name": "z",
                "cas_number": "2-22-2",
            },
        ],
    )
    transfers = create_df(
        spark, f"{SUBSTANCE} string, {NAME} string, {YEAR} int", reported
    )
    assert collect_rows(cas_lookup.resolve_cas_numbers(transfers, registry)) == [
        ("1", 1, "a", "id", None),
        ("2", 1, "z", "name", "2-22-2"),
        ("3", 1, "A", "none", None),
    ]


def test_cas_cache_upsert_is_atomic_and_idempotent(spark, workspace):
    schema = f"{SUBSTANCE} string, cas_number string"
    cache = workspace.table("cache")
    resolved = create_df(spark, schema, [("1", "a"), ("2", "b")])
    cache.replace(create_df(spark, schema, [("1", None)]))
    with stopped_before_publishing("cache"):
        cas_lookup.upsert_cas_cache(cache, resolved)
    assert collect_rows(cache.read()) == [("1", None)]
    for actions in (["filled", "inserted"], ["kept", "kept"]):
        assert (
            collect_values(cas_lookup.upsert_cas_cache(cache, resolved), "action")
            == actions
        )
        assert collect_rows(cache.read()) == [("1", "a"), ("2", "b")]


def make_staged_records(spark, *rows):
    columns = (FACILITY, SECTOR, SUBSTANCE, CLASS, AMOUNT, YEAR)
    row_dicts = [dict(zip(columns, row)) for row in rows]
    legacy_defaults = {CLASS: legacy_class.LEGACY_CLASS, YEAR: 2000}
    return table(spark, "staged_records", row_dicts, country="USA", **legacy_defaults)


def test_imputation_falls_back_through_every_evidence_level(spark):
    targets = [("f", 999999, "s")]
    targets += [("g", code, "s") for code in (123456, 123450, 123400, 123000, 12, 1)]
    targets += [("f", 123456, "t"), ("g", 123456, "t"), ("f", None, "s")]
    records = make_staged_records(
        spark, *targets, ("f", 123456, "s", "landfill_rcra", None)
    )
    imputed = legacy_class.impute_legacy_records(records)
    assert collect_rows(imputed.rows, "line_id", "evidence_level", "imputed_class") == [
        (line_id, 8 - line_id, "landfill_rcra") for line_id in range(1, 10)
    ]
    assert collect_values(imputed.quarantine, "reason") == ["no_sector"]


def test_imputation_scores_class_by_count_times_mass_of_earliest_records(spark):
    records = make_staged_records(
        spark,
        ("x", 11, "count"),
        ("a", 11, "count", "impoundment", 30.0),
        ("a", 11, "count", "impoundment", 1000.0, 2005),
        ("b", 11, "count", "landfill_rcra", 8.0),
        ("c", 11, "count", "landfill_rcra", 8.0),
        ("x", 11, "tie"),
        ("a", 11, "tie", "landfill_other", 0.1),
        ("b", 11, "tie", "landfill_other", 0.2),
        ("c", 11, "tie", "impoundment_rcra", 0.6),
    )
    imputed = legacy_class.impute_legacy_records(records).rows
    assert collect_rows(imputed, SUBSTANCE, "evidence_level", "imputed_class") == [
        ("count", 6, "landfill_rcra"),
        ("tie", 6, "impoundment_rcra"),
    ]


@pytest.mark.parametrize(
    ("other_class", "classes", "reasons"),
    [
        ("impoundment", ["impoundment"] * 2, []),
        ("injection", ["injection"], ["no_evidence"]),
    ],
)
def test_legacy_class_is_never_published(
    spark, workspace, other_class, classes, reasons
):
    reports = tri_reports(
        spark, {"landfill_or_impoundment": "1000", other_class: "2000"}
    )
    registry = table(
        spark, "substance_registry", [{"substance_name": "name", "cas_number": "c"}]
    )
    harmonised = tri.harmonise_tri(
        reports, registry, make_sector_concordance(spark, "USA_NAICS", 111111, 2)
    )
    records = harmonised.publish(workspace)
    assert collect_rows(records, CLASS, SECTOR, "cas_number") == [
        (name, 2, "c") for name in classes
    ]
    assert collect_values(workspace.quarantine(), "reason") == reasons
    assert collect_values(workspace.read("tri_cas_lookup"), "matched_by") == ["name"]


def run_harmonise_npri(spark, *rows):
    reports = table(
        spark, "npri_reports", rows, source_file="transfers", units="kg", **DEFAULT_KEY
    )
    return npri.harmonise_npri(
        reports, make_sector_concordance(spark, "CAN_NAICS", 5, 50)
    )


def test_npri_rows_are_converted_dropped_or_quarantined(spark):
    harmonised = run_harmonise_npri(
        spark,
        {
            "quantity": 0.000125,
            "units": "tonnes",
            "basis": "M3",
            SUBSTANCE: " 0050-00-00",
        },
        {"quantity": 2675.0, "units": "grams", "basis": "", SUBSTANCE: "NA - 01"},
        {"quantity": 3e20, "group_name": "On-site"},
        {"source_file": "disposals", "group_name": "Off-site", "basis": "C"},
        {"source_file": "disposals", "group_name": "Pond (On-site)"},
        {"source_file": "disposals"},
        *({SUBSTANCE: "NA - 22"}, {"units": "g TEQ"}, {"units": None}),
        *({"units": "KG"}, {"basis": "X"}, {YEAR: None}),
    )
    assert collect_rows(harmonised.rows, AMOUNT, "reliability_score", "cas_number") == [
        (None, 3, "0"),
        (0.12, 1, "50-00-0"),
        (2.68, 5, None),
        (3e20, 5, "0"),
    ]
    reasons = collect_values(harmonised.quarantine, "reason")
    assert reasons == ["missing_key", "unknown_basis", "unknown_units"]


def test_npri_rows_fan_out_across_sectors_of_same_year(spark):
    harmonised = run_harmonise_npri(
        spark,
        {YEAR: 1, SECTOR: 9},
        {YEAR: 2, SECTOR: None},
        *({YEAR: 3, SECTOR: code} for code in (7, 5, 0)),
        {YEAR: 4, SECTOR: 1, "units": "g TEQ"},
        {YEAR: 1, SECTOR: 0, FACILITY: "never placed"},
    )
    expected = [(1, 9), (2, 50)] + [(3, 7)] * 3 + [(3, 50)] * 6
    assert collect_rows(harmonised.rows, YEAR, SECTOR) == expected
    report = collect_rows(harmonised.side_tables["npri_fan_out"])
    assert report == [(1, 2, 1, 0, 1), (2, 1, 0, 0, 1), (3, 3, 0, 6, 9)]


def test_npi_rows_are_converted_dropped_or_quarantined(spark):
    rows = [
        {AMOUNT: 0.125, "basis": "3; 4", "report_period": "FY 2008/2009, 2010/2011"},
        {AMOUNT: 2.675, "basis": "n/a"},
        *({CLASS: " Off-site"}, {CLASS: "off-site"}, {CLASS: None}),
        *({SUBSTANCE: 68}, {SUBSTANCE: 2}, {SUBSTANCE: None}),
        *(
            {"basis": "1, 9"},
            {"report_period": "2009"},
            {FACILITY: None, SUBSTANCE: None},
        ),
    ]
    defaults = {
        FACILITY: "f",
        SUBSTANCE: 1,
        CLASS: "Off-site",
        "report_period": "2014/2015",
    }
    harmonised = npi.harmonise_npi(
        table(spark, "npi_transfers", rows, **defaults),
        table(spark, "npi_substances", [{SUBSTANCE: 1}, {SUBSTANCE: 68}]),
    )
    assert collect_rows(
        harmonised.rows, YEAR, SUBSTANCE, AMOUNT, "reliability_score"
    ) == [
        (2009, "1", 0.12, 2),
        (2015, "1", 2.68, 0),
    ]
    reasons = collect_values(harmonised.quarantine, "reason")
    assert reasons == ["missing_key", "unknown_basis", "unreadable_period"]


def test_stage_files_round_trip_arbitrary_text_and_numbers(spark, workspace):
    rng = random.Random(6)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "é",
        "\0",
        "﻿",
        "0",
    ]
    texts = ["NA", "null", "007", "", None, *tokens]
    texts += ["".join(rng.choices(tokens, k=4)) for _ in range(500)]
    amounts = [None, 0.01, -0.0, 1e21, 123456789.12]
    rows = [
        {"country": rng.choice(["AUS", "USA"]), AMOUNT: rng.choice(amounts), NAME: text}
        for text in texts
    ]
    stage_files.write_stage_files(
        table(spark, "staged_records", [{"country": "CAN"}]), workspace
    )
    records = table(spark, "staged_records", rows)
    stage_files.write_stage_files(records, workspace)
    expected = collect_rows(records.replace("", None), "line_id", *RECORD_COLUMNS)
    assert collect_rows(stage_files.read_stage_files(workspace)) == expected
