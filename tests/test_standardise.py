"""Tests for sector, substance and class mappings, using small synthetic code lists."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import make_code_lists, collect_rows, table
from wastetrail.standardise import conform, sectors, substances, vintages

SECTOR = "national_sector_code"
SUBSTANCE = "national_substance_id"
NAME = "national_substance_name"


@pytest.fixture
def editions(spark):
    links = [
        *[(1997, "1", "2"), (2002, "2", "3"), (2007, "3", "4"), (2007, "3", "5")],
        *[(2012, "5", "9"), (2012, "4", "8"), (2012, "5", "9")],
        *[(1997, "20", "21"), (2012, "20", "22")],
        (2002, "8", "30"),
        *[(2012, "0", "1"), (2012, "x", "1"), (2012, "1", None), (1992, "1", "1")],
    ]
    rows = [dict(zip(("from_year", "from_code", "to_code"), link)) for link in links]
    return table(spark, "sector_concordance", rows, kind="vintage", classification="C")


def test_builds_maximal_edition_chains(editions):
    assert collect_rows(
        vintages.build_edition_chains(editions).drop("classification")
    ) == [
        (0, 0, 0, 20, 22),
        (0, 8, 30, 0, 0),
        (1, 2, 3, 4, 8),
        (1, 2, 3, 5, 9),
        (20, 21, 0, 0, 0),
    ]


def test_mapping_prefers_oldest_edition_and_breaks_ties_by_final_link_order(editions):
    mapping = {
        row[1]: row[2:] for row in collect_rows(vintages.edition_mapping(editions))
    }
    assert len(mapping) == 11
    assert mapping[1] == (1997, 9, "mapped")
    assert mapping[8] == (2017, 8, "current")
    assert mapping[20] == (1997, 20, "dead_end")
    newest_df = vintages.edition_mapping(editions, prefer="newest").where("code = 20")
    assert collect_rows(newest_df) == [("C", 20, 2012, 22, "mapped")]


def test_reused_code_does_not_merge_code_families(editions):
    families_df = (
        vintages.build_code_families(editions)
        .where("code IN (1, 8, 20)")
        .drop("classification")
    )
    assert collect_rows(families_df) == [
        (1997, 1, 1, 7, 2),
        (1997, 20, 8, 2, 0),
        (2002, 8, 10, 2, 0),
        (2012, 20, 9, 2, 1),
        (2017, 8, 1, 7, 2),
    ]


def test_sector_maps_to_most_frequent_division_per_name(spark):
    links = [
        *[("isic", "01p", " FARMS ", code) for code in ("2010", "20-20", "0111")],
        *[("isic", "1", "Other", code) for code in ("3000", "2900")],
        *[("isic", "2", None, "1000"), ("isic", "3", "No code", "n/a")],
        *[("division", "020", "First", "C"), ("division", "20", "Second", "C")],
    ]
    rows = [
        dict(zip(("kind", "from_code", "from_title", "to_code"), link))
        for link in links
    ]
    concordance_df = table(spark, "sector_concordance", rows, classification="ANZSIC")
    record_rows = [{SECTOR: code} for code in (1, 1, 2, 3, None)]
    records_df = table(spark, "staged_records", record_rows, country="AUS")
    assert collect_rows(
        sectors.standardise_sectors(records_df, concordance_df).drop("classification")
    ) == [
        (1, 1, "Farms", 20, "First"),
        (1, 2, "Other", 29, None),
        (2, 1, None, None, None),
        (3, 1, None, None, None),
    ]


def substance_map(spark, reported_substances, crosswalk=(), registry=()):
    records = [
        dict(zip(("country", SUBSTANCE, NAME, "cas_number"), row))
        for row in reported_substances
    ]
    return substances.standardise_substances(
        table(spark, "staged_records", records),
        table(spark, "substance_crosswalk", crosswalk, register="TRI"),
        table(spark, "substance_registry", registry),
    )


def test_named_crosswalk_row_overrides_reported_cas_number(spark):
    mapping_df = substance_map(
        spark,
        [
            ("USA", "1", "group", "1-11-1"),
            ("USA", "2", "nameless", "1-11-1"),
            ("USA", "3", "nameless", None),
            ("USA", "4", None, None),
            ("CAN", "5", "group", None),
        ],
        crosswalk=[
            {
                NAME: "group",
                "generic_substance_id": "G",
                "generic_substance_name": "Group",
            },
            {NAME: "group", "generic_substance_id": "later"},
            {NAME: "nameless", "generic_substance_id": "N"},
            {"cas_number": "2-22-2", "generic_substance_name": "Unnamed"},
        ],
        registry=[
            {"cas_number": "1-11-1", "systematic_name": "One"},
            {"systematic_name": "None"},
        ],
    )
    columns = [
        SUBSTANCE,
        "cas_number",
        "generic_substance_id",
        "generic_substance_name",
    ]
    assert collect_rows(mapping_df, *columns) == [
        ("1", None, "G", "Group"),
        ("2", "1-11-1", "1111", "One"),
        ("3", None, "N", None),
        ("4", "2-22-2", "2222", "Unnamed"),
        ("5", None, None, None),
    ]


def test_substances_cluster_transitively_on_identifiers_of_same_type(spark):
    reported_substances = [
        ("USA", "1", "Lead", None),
        ("CAN", "2", " LEAD ", "1-11-1"),
        ("AUS", "3", "", "1-11-1"),
        ("AUS", "4", "1-11-1", "7"),
        ("AUS", "5", "", "7"),
    ]
    clusters_df = substances.build_identity_clusters(
        substance_map(spark, reported_substances)
    ).drop("register")
    assert collect_rows(clusters_df) == [(n, 1, 3, 3) for n in "123"] + [
        ("4", 4, 1, 1),
        ("5", 5, 1, 1),
    ]


def test_conform_uses_first_match_even_if_null(spark):
    rows = [
        {"line_id": 5, "country": "USA"},
        {"line_id": 70, "country": "USA", "cas_number": "1-11-1"},
        {"line_id": 900, "country": "AUS", "cas_number": "1-11-1"},
    ]
    class_rows = [
        {"generic_transfer_class_id": class_id} for class_id in (None, "M1", "M2")
    ]
    crosswalk_df = table(spark, "class_crosswalk", class_rows, register="TRI")
    records_df = table(spark, "staged_records", rows, **{SUBSTANCE: "1"})
    conformed_df = conform.conform_records(
        records_df, make_code_lists(spark, class_crosswalk=crosswalk_df)
    )
    columns = [
        "transfer_record_id",
        "line_id",
        "generic_substance_id",
        "generic_transfer_class_id",
    ]
    assert collect_rows(conformed_df, *columns) == [
        (1, 900, "1111", None),
        (2, 5, None, "M1"),
        (3, 70, None, "M1"),
    ]


def test_unknown_country_raises_error(spark):
    records_df = table(spark, "staged_records", [{"country": "FRA"}])
    with pytest.raises((PySparkException, Py4JJavaError), match="unknown country: FRA"):
        conform.conform_records(records_df, make_code_lists(spark)).count()
