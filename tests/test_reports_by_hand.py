"""Tests for quality checks, analytics and figures using synthetic rows and hand-computed results."""

import math
from statistics import NormalDist, stdev

import pytest

from tests import small_world
from tests.small_world import DELIVERED, PUBLISHED, named
from tests.support import assert_same_rows, create_data_dir, collect_rows
from wastetrail.cli import discover_jobs
from wastetrail.facts import AMOUNT, CLASS, SECTOR, SUBSTANCE, YEAR

FACILITY = "national_facility_id"
CODE = "national_sector_code"
SUBSTANCE_ID = "national_substance_id"
CLASS_NAME = "national_transfer_class_name"

DEFAULT_FACT = {
    YEAR: 2019,
    AMOUNT: 1.0,
    "reliability_score": 1,
    SUBSTANCE: "s",
    SECTOR: "x",
}
DEFAULT_FACT |= {CLASS: "Recycling", "country": "USA"}
DEFAULT_RECORD = small_world.TABLES["staged_records"][5]
DEFAULT_KEY = {
    YEAR: 2000,
    FACILITY: "f",
    CODE: 1,
    SUBSTANCE_ID: "50",
    "national_substance_name": "n",
}
US_LINE = DEFAULT_KEY | {
    "source_file": "US_3a_2000.txt",
    "units": "Grams",
    "storage_only": "1000",
}
CANADIAN_LINE = DEFAULT_KEY | {
    "source_file": "transfers",
    "units": "kg",
    "quantity": 1.0,
}
AUSTRALIAN_RECORD = {FACILITY: "f", SUBSTANCE_ID: 1, "report_period": "2018/2019"}
AUSTRALIAN_RECORD |= {CLASS_NAME: "Off-site"}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and collects its rows.

    Tables passed to the function override the defaults in ``small_world.TABLES``.
    """

    def run_job(name, **tables):
        data_dir = create_data_dir(tmp_path, **small_world.TABLES | tables)
        return collect_rows(discover_jobs()[name](spark, data_dir))

    return run_job


def make_row_variants(defaults, columns, *rows):
    return [defaults | row for row in named(columns, *rows)]


def test_reconciliation_assigns_first_matching_outcome_to_each_raw_row(run):
    tri_rows = [
        {"source_file": "US_3b_2015.txt", SUBSTANCE_ID: "MIXTURE"},
        {SUBSTANCE_ID: "MIXTURE"},
    ]
    tri_rows += [{"storage_only": "NA", YEAR: None}, {"storage_only": "1E400"}]
    tri_rows += [
        {YEAR: None, "units": None},
        {"units": "tons"},
        {"injection": "2E18"},
        {},
        {},
    ]
    npri_rows = [{"source_file": "disposals"}, {SUBSTANCE_ID: "NA - 22", "units": None}]
    npri_rows += [
        {"units": "g TEQ"},
        {FACILITY: "g", "basis": "?"},
        {FACILITY: "g", CODE: 0},
    ]
    npri_rows += [{CODE: 0}, {}]
    npi_rows = [
        {CLASS_NAME: "On-site"},
        {SUBSTANCE_ID: 68},
        {"basis": "9", SUBSTANCE_ID: 2},
    ]
    npi_rows += [{SUBSTANCE_ID: None}, {SUBSTANCE_ID: 2}, {}]
    actual = run(
        "raw_row_reconciliation",
        tri_reports=[US_LINE | row for row in tri_rows],
        npri_reports=[CANADIAN_LINE | row for row in npri_rows],
        npi_transfers=[AUSTRALIAN_RECORD | row for row in npi_rows],
        npi_substances=[{SUBSTANCE_ID: 1}] * 2,
    )
    common_counts = {"excluded_substance": 1, "quarantined": 1}
    assert {
        r: {outcome: n for register, outcome, n in actual if register == r}
        for r, *_ in actual
    } == {
        "TRI": common_counts
        | {"unused_file": 1, "no_amount": 2, "null_key": 1, "kept": 3},
        "NPRI": common_counts
        | {"not_off_site": 1, "excluded_units": 1, "no_sector": 1, "kept": 2},
        "NPI": common_counts | {"not_off_site": 1, "unknown_substance": 2, "kept": 1},
    }


def test_key_checks_skip_nulls_and_count_duplicates(run):
    assert run(
        "input_key_checks",
        npi_transfers=named(
            f"record_id {SUBSTANCE_ID}", (1, 9), (1, 9), (2, None), (3, 4)
        ),
        npi_substances=named(SUBSTANCE_ID, (4,), (4,)),
        npri_reports=named(CLASS_NAME, ("a",), ("A",), ("b",), (None,)),
        class_crosswalk=named(
            f"register {CLASS_NAME}", ("NPRI", "a"), *[("TRI", "b"), ("TRI", None)] * 2
        ),
        substance_crosswalk=named(
            "generic_substance_id cas_number", ("ZN", None), (None, "1-2")
        ),
        category_members=named(
            "generic_substance_id", ("ZN",), ("12",), ("1-2",), (None,)
        ),
    ) == [
        ("category_members", "orphan", "1-2", 1),
        ("class_crosswalk", "duplicate", "TRI|b", 2),
        ("npi_substances", "duplicate", "4", 2),
        ("npi_transfers", "duplicate", "1", 2),
        ("npi_transfers", "orphan", "9", 2),
        ("npri_reports", "orphan", "A", 1),
        ("npri_reports", "orphan", "b", 1),
    ]


def test_potw_totals_are_compared_exactly_at_any_magnitude(run):
    tri_rows = make_row_variants(
        {"source_file": "US_3c_2018.txt"},
        "document_id potw_total potw_air potw_streams",
        (1, "0.3", "0.1", " 2E-1 "),
        *[(2, "5", "1,200", None), (2, None, "2", "0")],
        (3, "2E18", None, None),
        (4, "2E30", "2" + "0" * 30, "1E-30"),
        (5, "1E40", "9" * 40, "1"),
    )
    tri_rows.append(
        {"source_file": "US_3c_2017.txt", "document_id": 6, "potw_total": "1"}
    )
    assert run("potw_total_check", tri_reports=tri_rows) == [
        (2, None, 2, 5.0, 2.0, -3.0),
        (3, None, 1, 2e18, 0.0, -2e18),
        (4, None, 1, 2e30, 2e30, 1e-30),
    ]


def test_unmapped_codes_include_null(run):
    assert run("crosswalk_coverage") == [
        ("TRI", "class", None, 1, 1, 5.0, 2017, 2017),
        ("TRI", "class", "unlisted", 1, 1, 0.0, 2019, 2019),
        ("TRI", "sector", None, 1, 1, 5.0, 2017, 2017),
        ("TRI", "sector", "40", 1, 1, 0.0, 2019, 2019),
        ("TRI", "substance", "100", 2, 2, 5.0, 2017, 2019),
    ]


def test_backtest_uses_only_evidence_before_2012(run):
    records = make_row_variants(
        DEFAULT_RECORD,
        f"{YEAR} {FACILITY} {SUBSTANCE_ID} {CLASS_NAME} {AMOUNT}",
        *[(2011, "a", "1", "landfill_rcra", 2.0), (2011, "a", "1", "impoundment", 2.0)],
        *[(2012, "a", "1", "landfill_rcra", 900.0)] * 2,
        (2013, "b", "2", "impoundment", None),
    )
    assert run("imputation_backtest", staged_records=records) == [
        (-1, "impoundment", "impoundment", 1, 0.0),
        (7, "landfill_rcra", "impoundment", 2, 1800.0),
    ]
    assert run("imputation_backtest", staged_records=records[4:]) == [
        (None, "impoundment", None, 1, 0.0)
    ]


def test_reused_sector_code_is_reported_as_vintage_conflict(run):
    concordance = make_row_variants(
        {"kind": "vintage", "classification": "USA_NAICS"},
        "from_year from_code to_code",
        *[(2007, "1", "2"), (2012, "2", "20"), (2012, "1", "10")],
    )
    tri_rows = make_row_variants(
        US_LINE, f"{CODE} {YEAR}", (1, 2008), (1, 2013), (2, 2013)
    )
    actual = run(
        "sector_vintage_conflicts",
        sector_concordance=concordance,
        tri_reports=tri_rows,
        npri_reports=[CANADIAN_LINE],
    )
    assert actual == [("USA_NAICS", 1, 2, 2008, 2013, 20, 10)]


def test_pending_registry_lookups_are_deduplicated_and_resolved_by_any_match(run):
    substance_columns = f"{SUBSTANCE_ID} national_substance_name"
    tri_rows = make_row_variants(
        US_LINE, substance_columns, ("01", "a #"), ("1", "b"), ("2", "a #"), ("3", "c")
    )
    id_cas_pairs = [("1", "9-9"), ("2", "9-9"), ("3", "8-8"), ("4", None)]
    assert run(
        "pending_registry_lookups",
        tri_reports=tri_rows,
        staged_records=make_row_variants(
            DEFAULT_RECORD, f"{SUBSTANCE_ID} cas_number", *id_cas_pairs, id_cas_pairs[0]
        ),
        substance_registry=[{"substance_name": "c"}, {"cas_number": "8-8"}],
    ) == [
        ("cas", "9-9", "substance/cas/9-9?qualifier=exact", 2),
        ("id", "1", "substance/alt_id/1/alt_id_type/22?qualifier=exact", 1),
        ("id", "2", "substance/alt_id/2/alt_id_type/22?qualifier=exact", 1),
        ("name", "a #", "substance/name/a #?excludeSynonyms=true", 2),
    ]


def test_delivery_restates_years_with_backfilled_sector(run):
    npri_rows = make_row_variants(
        CANADIAN_LINE,
        f"{YEAR} {CODE} landed_at",
        *[(2000, 0, PUBLISHED), (2001, 11, PUBLISHED), (2019, 22, DELIVERED)],
    )
    actual = run(
        "delivery_restatements",
        tri_reports=make_row_variants(US_LINE, "landed_at", (PUBLISHED,), (DELIVERED,)),
        npri_reports=npri_rows,
        npi_transfers=make_row_variants(
            AUSTRALIAN_RECORD, "landed_at", (PUBLISHED,), (DELIVERED,)
        ),
        npi_substances=[{SUBSTANCE_ID: 1}],
    )
    assert [(row[0], row[2], row[6], *row[9:]) for row in actual] == [
        (2000, 1, 1.0, "USA", 1, 0, "reported"),
        (2000, 1, 2.0, "USA", 0, 1, "reported"),
        (2000, 11, 1.0, "CAN", 1, 0, "restated"),
        (2000, 22, 1.0, "CAN", 0, 1, "restated"),
        (2019, None, None, "AUS", 1, 2, "reported"),
        (2019, 22, 1.0, "CAN", 0, 1, "reported"),
    ]


def test_class_inflow_equals_outflow_to_its_tier(run):
    facts = make_row_variants(
        DEFAULT_FACT,
        f"{SECTOR} {CLASS} {AMOUNT}",
        *[("x", "Landfill", 1.0), ("y", "Landfill", 2.0), ("x", "New", 1.0)],
        *[(None, "Landfill", 9.0), ("x", "Landfill", -9.0)],
    )
    assert [row[2:] for row in run("chemical_flow_analysis", transfer_facts=facts)] == [
        (1, "x", "Landfill", 1.0, 0.25),
        (1, "x", "New", 1.0, 0.25),
        (1, "y", "Landfill", 2.0, 0.5),
        (2, "Landfill", "Disposal", 3.0, 0.75),
        (2, "New", "Unknown", 1.0, 0.25),
    ]


def test_scenarios_with_equal_exact_amounts_are_ranked_by_name(run):
    facts = make_row_variants(
        DEFAULT_FACT,
        f"{CLASS} {AMOUNT} reliability_score",
        *[("b", 0.1, 1), ("b", 0.2, 4), ("a", 0.15, 0), ("a", 0.15, 5)],
        *[("c", 1.0, 1), ("d", 2.0, 0), ("c", 0.0, 1), (None, 1.0, 1)],
    )
    assert_same_rows(
        [row[3:] for row in run("exposure_scenarios", transfer_facts=facts)],
        [
            (1, "a", 2, 0.3, 1 / 3, 5.0),
            (2, "b", 2, 0.3, 1 / 3, 3.0),
            (3, "d", 1, 2.0, 1 / 6, None),
        ],
    )


def test_concept_drift_compares_two_five_year_periods(run):
    year_class_pairs = [
        (2009, "z"),
        (2010, "b"),
        (2014, "a"),
        (2015, "b"),
        *[(2019, "c")] * 3,
        (2020, "z"),
    ]
    facts = make_row_variants(DEFAULT_FACT, f"{YEAR} {CLASS}", *year_class_pairs) + [
        DEFAULT_FACT | {SECTOR: "late only"}
    ]
    assert run("scenario_concept_drift", transfer_facts=facts) == [
        ("s", "x", 2, 4, "a", "c", 0.75)
    ]


def test_year_change_uses_previous_year_with_non_null_amount(run):
    amounts = [(2000, 0.1), (2000, 0.2), (2001, -0.1), (2002, None), (2003, 0.0)]
    records = make_row_variants(DEFAULT_RECORD, f"{YEAR} {AMOUNT}", *amounts)
    assert [row[3:] for row in run("facility_year_change", staged_records=records)] == [
        (2000, 0.3, None, None, None, "first"),
        (2001, -0.1, 2000, 0.3, -0.4, "continued"),
        (2003, 0.0, 2001, -0.1, 0.1, "resumed"),
    ]


def test_top_five_facilities_break_ties_by_country_and_id(run):
    transfers = [("USA", facility_id, 1.0) for facility_id in ("9", "10", "a", "B")] + [
        ("CAN", "z", 1.0)
    ]
    transfers += [("USA", "big", 2.5)] * 2 + [("USA", "big", -9.0)]
    records = make_row_variants(
        DEFAULT_RECORD, f"country {FACILITY} {AMOUNT}", *transfers
    )
    assert [
        row[2:] for row in run("top_facilities_per_substance", staged_records=records)
    ] == [
        (1, "USA", "big", 5.0, 0.5, 0.5),
        (2, "CAN", "z", 1.0, 0.1, 0.6),
        (3, "USA", "10", 1.0, 0.1, 0.7),
        (4, "USA", "9", 1.0, 0.1, 0.8),
        (5, "USA", "B", 1.0, 0.1, 0.9),
    ]


def test_transitions_require_consecutive_years_and_break_ties_by_lowest_class_id(run):
    records = make_row_variants(
        DEFAULT_RECORD,
        f"{YEAR} {CLASS_NAME} {AMOUNT}",
        *[(2000, "recovery", 0.1), (2000, "recovery", 0.2), (2000, "burning", 0.3)],
        *[
            (2001, "incineration", 1.0),
            (2001, "unlisted", 9.0),
            (2002, "recovery", 1.0),
        ],
        *[(2003, "recovery", 0.0), (2004, "burning", 1.0)],
    )
    assert run("class_transitions", staged_records=records) == [
        ("USA", "G1", "G1", 1, 0.5),
        ("USA", "G1", "G2", 1, 0.5),
    ]


def test_inventory_factors_aggregate_facility_years(run):
    assert_same_rows(
        run("inventory_factors"),
        [
            ("50000", 20, "G1", 2, 1, 3, 140 / 3, 30.0, 93.0, 110 / 140),
            ("50000", 20, "G2", 1, 1, 1, 0.2, 0.2, 0.2, 0.0),
            ("ZN", 7, "G2", 1, 1, 1, 0.1, 0.1, 0.1, 0.0),
        ],
    )


def test_section_flows_group_unmapped_mass_under_null(run):
    records = [
        *small_world.TABLES["staged_records"],
        DEFAULT_RECORD | {CLASS_NAME: None, AMOUNT: 70.0},
    ]
    assert run("industry_section_flows", staged_records=records) == [
        ("AUS", 2019, "C", "G2", 1, 0.2, 1.0),
        ("CAN", 2019, "B", "G2", 1, 0.1, 1.0),
        ("USA", 2017, None, None, 1, 5.0, 1.0),
        ("USA", 2018, "C", "G1", 1, 10.0, 1.0),
        ("USA", 2019, "C", None, 1, 70.0, 0.35),
        ("USA", 2019, "C", "G1", 2, 130.0, 0.65),
    ]


def test_class_shares_exclude_nulls_and_ignore_amounts(run):
    rows = [
        ("AUS", "a", 0.0),
        *[("AUS", "A", -1.0)] * 3,
        ("AUS", None, 1.0),
        ("CAN", "a", 1.0),
    ]
    facts = make_row_variants(DEFAULT_FACT, f"country {CLASS} {AMOUNT}", *rows)
    assert run("class_share_by_country", transfer_facts=facts) == [
        ("Australia", "A", 3, 75.0),
        ("Australia", "a", 1, 25.0),
        ("Canada", "a", 1, 100.0),
    ]


def test_reliability_percentages_round_half_even(run):
    facts = make_row_variants(
        DEFAULT_FACT, "reliability_score", (0,), *[(3,)] * 399, *[(5,)] * 400
    )
    assert run("reliability_frequency", transfer_facts=facts) == [
        (0, 1, 0.12, "0.12%"),
        (3, 399, 49.88, "49.88%"),
        (5, 400, 50.0, "50.0%"),
    ]


def test_figures_preserve_missing_values_and_handle_large_amounts(run):
    facts = make_row_variants(
        DEFAULT_FACT, f"{YEAR} {SECTOR} {AMOUNT}", (2005, "x", 1e26), (2019, "y", -2.5)
    )
    assert run("top_sectors", transfer_facts=facts) == [
        (1, "x", 1e26, "100,000,000,000,000,000,000 m"),
        (2, "y", -2.5, "-2"),
    ]
    assert run("top_sector_yearly_flows", transfer_facts=facts) == [
        (2005, "x", 1e26),
        (2005, "y", None),
        (2019, "x", None),
        (2019, "y", -2.5),
    ]
    points = {row[:3]: row[3] for row in run("figure_datasets", transfer_facts=facts)}
    assert len(points) == 50
    assert points["class_share_by_year", "Recycling", "2005"] == 100.0
    assert points["log_amount_distribution", "2005", "Recycling"] == pytest.approx(
        math.log(1e26)
    )
    assert points["top_sector_class_heatmap", "y", "Recycling"] is None
    assert points["substance_yearly_flows", "2019", "Methyl carbitol/CAN"] == 0.0


def test_log_amounts_use_exact_quartiles_and_gaussian_kde(run):
    facts = make_row_variants(
        DEFAULT_FACT, AMOUNT, (1.0,), (10.0,), (10.0,), (1e4,), (0.0,)
    ) + [DEFAULT_FACT | {YEAR: 2018}]
    ln10 = math.log(10)
    assert_same_rows(
        run("log_amount_distribution", transfer_facts=facts),
        [(2019, "Recycling", 4, 0.0, 0.75 * ln10, ln10, 1.75 * ln10, 4 * ln10)],
    )
    log_amounts = [0, ln10, ln10, 4 * ln10]
    bandwidth = stdev(log_amounts) * 4**-0.2
    curve = run(
        "log_amount_density", transfer_facts=[*facts, DEFAULT_FACT | {YEAR: 2005}]
    )
    assert [curve[0][4], curve[99][4]] == pytest.approx(
        [-2 * bandwidth, 4 * ln10 + 2 * bandwidth]
    )
    expected = [
        sum(NormalDist(x, bandwidth).pdf(row[4]) for x in log_amounts) / 4
        for row in curve
    ]
    assert [row[5] for row in curve] == pytest.approx(expected)


def test_network_components_and_final_flow_destinations(run):
    tri_rows = make_row_variants(
        US_LINE,
        "site_id receiver_site_id storage_only",
        *[(3, 2, "2E30"), (4, 2, "1000"), (2, 1, "2E30"), (7, 7, "1"), (8, None, "1")],
    )
    assert run("transfer_network_components", tri_reports=tri_rows) == [
        (1, 1, 4, 1),
        (2, 1, 4, 3),
        (3, 1, 4, 1),
        (4, 1, 4, 1),
        (7, 7, 1, 0),
    ]
    # Site 2 retains exactly 1 kg of the 2e27 kg it receives.
    assert_same_rows(
        [row[2:] for row in run("flow_final_destinations", tri_reports=tri_rows)],
        [(3, 1, 2e27), (3, 2, 1.0), (4, 1, 1.0), (4, 2, 5e-28)],
    )
