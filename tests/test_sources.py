"""Extraction tests. All downloads, including the malformed ones, are synthetic."""

import json
from functools import partial
from io import BytesIO
from zipfile import ZIP_DEFLATED, ZipFile

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support import create_data_dir, day, collect_rows, table, collect_values
from wastetrail.configuration import DEFAULTS
from wastetrail.plans import extract
from wastetrail.sources import (
    archives,
    downloads,
    links,
    npi_payloads,
    npri_files,
    structures,
    tri_files,
)
from wastetrail.sources.inputs import read_input
from wastetrail.sources.tri_layouts import (
    DETAILED_SEWAGE_LAYOUT,
    MAIN_LAYOUT,
    SEWAGE_LAYOUT,
)
from wastetrail.storage.workspace import Run

FOLLOW_LABELS_SETTINGS = DEFAULTS.updated({"tri": {"follow_labels": True}}).tri


def make_download(source, key, content, status=200, on=0):
    content = content.encode() if isinstance(content, str) else content
    request = {"source": source, "request_key": key}
    return {**request, "content": content, "http_status": status, "fetched_at": day(on)}


def make_landed_files(spark, *attempts):
    return table(spark, "landed_files", attempts)


def make_tri_line(layout, **values):
    fields = [""] * layout.width
    for name, value in values.items():
        fields[layout.positions[name]] = value
    return "\t".join(fields)


def make_tri_header(layout):
    return make_tri_line(layout, **{name: name for name in layout.positions})


def tri_file(name, *lines, **download_kwargs):
    content = "\r\n".join(lines).encode("latin-1")
    return make_download(
        "tri_file", f"https://us.example/{name}", content, **download_kwargs
    )


def test_selects_latest_successful_download(spark):
    landed_df = make_landed_files(
        spark,
        make_download("s", "a", "same instant, lower id", on=2),
        make_download("s", "a", "wanted", on=2),
        make_download("s", "a", "older", on=1),
        make_download("s", "a", "failed", status=503, on=3),
        make_download("s", "b", "failed", status=404),
        make_download("other", "a", "other source", on=9),
    )
    assert collect_values(
        downloads.get_latest_downloads(landed_df, "s"), "content"
    ) == [b"wanted"]


def test_tri_lines_are_parsed_by_position(spark):
    full_line = make_tri_line(
        DETAILED_SEWAGE_LAYOUT,
        national_substance_name=' "Éther\x85',
        reporting_year="2019",
        national_sector_code="12.5",
        potw_total="0",
        potw_estimated_basis="M ",
    )
    landed_df = make_landed_files(
        spark,
        tri_file(
            "US_3c_2019.txt",
            "header",
            full_line,
            "",
            "\tshort",
            full_line + "\t",
            full_line,
            "",
        ),
        tri_file("US_3c_2010.txt", "header", full_line),
        tri_file("US_3b_2011.txt", "header", full_line),
        tri_file("notes.txt", "header", full_line),
    )
    extracted = tri_files.extract_tri_files(landed_df)
    expected = (
        None,
        None,
        ' "Éther\x85',
        None,
        2019,
        None,
        "potw_total=0|potw_estimated_basis=M ",
    )
    assert collect_rows(tri_files.with_serialised_cells(extracted.rows)) == [
        (1, 2, "3c", 2019, *expected),
        (1, 4, "3c", 2019, "short", None, None, None, None, None, ""),
        (1, 6, "3c", 2019, *expected),
    ]
    assert collect_rows(extracted.quarantine, "file_id", "line_no", "reason") == [
        (1, 5, "too_many_fields")
    ]


def test_large_tri_file_is_split_across_partitions(spark, as_if_large):
    landed_df = make_landed_files(
        spark, tri_file("US_3b_2000.txt", *["\tfacility"] * 100_000)
    )
    lines_df = tri_files.extract_tri_files(landed_df).rows
    partition_sizes = collect_values(
        lines_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 99_999 and len(partition_sizes) > 1


def test_shifted_header_is_reported_and_can_be_parsed_by_label(spark):
    header = make_tri_header(SEWAGE_LAYOUT).replace(
        "\tpotw_total\t", "\t\t POTW_Total \t"
    )
    header = header.replace("units", "unit of measure")
    line = make_tri_line(SEWAGE_LAYOUT, units="Pounds", potw_total_basis="12")
    landed_df = make_landed_files(
        spark,
        tri_file("US_3b_2000.txt", header, line),
        tri_file("US_3a_2000.txt", make_tri_header(MAIN_LAYOUT)),
        make_download("tri_file", "US_3b_2001.txt", None),
    )
    audit_df = tri_files.audit_headers(landed_df)
    assert collect_rows(audit_df.where("file_id < 3").drop("file_id", "layout")) == [
        ("potw_total", 90, 91, "moved"),
        ("potw_total_basis", 91, 92, "moved"),
        ("units", 8, None, "missing"),
    ]
    assert collect_values(audit_df.where("file_id = 3"), "problem") == ["missing"] * 8
    by_label_df = tri_files.extract_tri_files(landed_df, FOLLOW_LABELS_SETTINGS).rows
    assert collect_rows(by_label_df, "units", "potw_total", "potw_total_basis") == [
        ("Pounds", "12", None)
    ]


def test_file_with_added_column_is_parsed_by_label(spark):
    header = f"new\t{make_tri_header(SEWAGE_LAYOUT)}"
    line = f"x\t{make_tri_line(SEWAGE_LAYOUT, potw_total='3')}"
    landed_df = make_landed_files(
        spark, tri_file("US_3b_2000.txt", header, line, line + "\t")
    )
    extracted = tri_files.extract_tri_files(landed_df, FOLLOW_LABELS_SETTINGS)
    assert collect_rows(extracted.rows, "line_no", "potw_total") == [(2, "3")]
    assert collect_rows(extracted.quarantine, "line_no", "reason") == [
        (3, "too_many_fields")
    ]


def test_supports_custom_layouts(spark):
    layout = {"width": 3, "first_year": 2020, "positions": {"units": 0, "potw_air": 1}}
    config = DEFAULTS.updated(
        {
            "tri": {"layouts": {"3d": layout}},
            "npri": {"width": 17, "positions": {"units": 16}},
        }
    )
    landed_df = make_landed_files(
        spark,
        tri_file("US_3d_2020.txt", "header", "Grams\t7\tM"),
        tri_file("US_3d_2019.txt", "header", "too early"),
        make_download("npri_file", "NPRI_transfers.csv", "header\n" + "," * 16 + "kg"),
    )
    lines_df = tri_files.extract_tri_files(landed_df, config.tri).rows
    assert collect_rows(lines_df, "units", "potw_air", "potw_air_basis") == [
        ("Grams", "7", "M")
    ]
    assert collect_values(
        npri_files.extract_npri_files(landed_df, config.npri).rows, "units"
    ) == ["kg"]


@pytest.mark.parametrize("source", ["npri_file", "npi_transfers"])
def test_large_download_is_parsed_once_across_multiple_tasks(
    spark, tmp_path, as_if_large, source
):
    if source == "npri_file":
        content = "header" + "\n2019,f" * 100_000
        extractor = npri_files.extract_npri_files
    else:
        content = json.dumps({"result": {"records": [{"record_id": 1}] * 100_000}})
        extractor = partial(npi_payloads.extract_npi_payloads, source=source)
    attempts = [
        make_download(source, "large", content),
        make_download(source, "broken", None),
    ]
    data_dir = create_data_dir(tmp_path, landed_files=attempts)
    extracted = extractor(read_input(spark, data_dir, "landed_files"))
    # Rows and quarantine both read the same materialised parser output, with one file per task.
    parsed_files = set(extracted.rows.inputFiles())
    assert parsed_files == set(
        extracted.quarantine.inputFiles()
    ) and data_dir not in str(parsed_files)
    rows_per_file = collect_values(
        extracted.rows.groupBy(F.input_file_name()).count(), "count"
    )
    assert sum(rows_per_file) == 100_000 and len(rows_per_file) > 1
    assert collect_values(extracted.quarantine, "reason") == ["no_content"]


def test_npri_records_are_parsed_by_position(spark):
    record = (
        b'2006,007,"A, ""B""\r\nC",,x,,50-00-0,\xff name,,group,,class,,1.5e2,kg,M\r\n'
    )
    content = b"header\n" + record + b"\n2007,8\n" + record[:-2] + b",\n"
    landed_df = make_landed_files(
        spark,
        make_download("npri_file", "x/NPRI_disposals.csv", content),
        make_download(
            "npri_file", "x/other.csv", b"header\n" + record.replace(b"1.5e2", b"NaN")
        ),
    )
    extracted = npri_files.extract_npri_files(landed_df)
    common_fields = (2006, "007", None, "50-00-0", "� name")
    assert collect_rows(extracted.rows) == [
        (1, "disposals", *common_fields, "group", "class", 150.0, "kg", "M"),
        (1, "disposals", 2007, "8", *[None] * 8),
        (2, None, *common_fields, None, "class", None, "kg", "M"),
    ]
    assert collect_rows(extracted.quarantine, "file_id", "reason") == [
        (1, "too_many_fields")
    ]


def test_invalid_json_field_nulls_only_its_column(spark):
    records = [
        {
            "record_id": "7",
            "national_facility_id": 12,
            "transfer_amount_kg": 1e-7,
            "basis": "",
        },
        {
            "record_id": 8,
            "national_sector_code": {"a": 1},
            "transfer_amount_kg": "withheld",
        },
        None,
        "text",
        ' {"record_id": 9}',
        "{'record_id': 9}",
        [{"record_id": 9}],
    ]
    payload = json.dumps({"result": {"records": records}, "more": [1]})
    contents = [payload, payload[:-3], '{"result": {"records": {}}}', None]
    landed_df = make_landed_files(
        spark, *(make_download("npi_transfers", str(c), c) for c in contents)
    )
    extracted = npi_payloads.extract_npi_payloads(landed_df, "npi_transfers")
    assert collect_rows(extracted.rows) == [
        (1, 1, 7, None, "12", None, None, None, 1e-7, ""),
        (1, 2, 8, *[None] * 7),
        *[(1, position, *[None] * 8) for position in range(3, 8)],
    ]
    assert collect_values(extracted.quarantine, "file_id") == [2, 3, 4]


def test_manifest_records_outcome_of_each_request(spark, workspace):
    line = make_tri_line(MAIN_LAYOUT, units="Pounds")
    landed_df = make_landed_files(
        spark,
        tri_file("US_3a_2000.txt", "header", line, line + "\t"),
        tri_file("US_3a_2000.txt", status=503, on=1),
        tri_file("US_3a_2001.txt", status=404),
        make_download("tri_file", "US_3b_2015.txt", None),
        make_download("npri_file", "NPRI_transfers.csv", None),
        make_download("npri_file", "NPRI_disposals.csv", ""),
        make_download("npi_substances", "page-1", '{"result": {"records": []}}'),
        make_download("npi_substances", "page-2", '{"result": '),
        make_download("tri_index", "index", "<html>"),
    )
    extract.run_extract(landed_df, Run(workspace, "test"))
    columns = ["file_id", "attempts", "outcome", "rows_written", "rows_quarantined"]
    assert collect_rows(workspace.read(extract.MANIFEST), *columns) == [
        (None, 1, "failed", 0, 0),
        (1, 2, "extracted", 1, 1),
        (4, 1, "skipped", 0, 0),
        (5, 1, "unreadable", 0, 0),
        (6, 1, "extracted", 0, 0),
        (7, 1, "extracted", 0, 0),
        (8, 1, "unreadable", 0, 0),
    ]
    assert collect_values(workspace.quarantine(), "file_id") == [1, 5, 8]


def test_keeps_last_link_per_target(spark):
    tri_html = """
        <select id="dynamic_select_button_old"><option value="https://a/US_1990.zip"></select>
        <SELECT name=y ID='dynamic_select_button'><option>Choose</option>
        <option value="https://a/US_2000.zip"><option value="http://a/US_2001.zip">
        <OPTION selected\nVALUE='https://b/US_2000.zip'></SELECT>
        <option value="https://a/US_2002.zip">"""
    npri_html = """
        <a href="/a/NPRI_transfers.csv" TITLE='Resource 5'><a title="resource 6"
        href="/b/NPRI_transfers.csv"><a title="Resource 56" href="/c/NPRI_disposals.csv">"""
    pages_df = make_landed_files(
        spark,
        make_download("tri_index", "a", tri_html),
        make_download("npri_index", "b", npri_html),
    )
    assert collect_rows(links.discover_links(pages_df)) == [
        (1, "tri_index", "2000", "https://b/US_2000.zip"),
        (2, "npri_index", "transfers", "/a/NPRI_transfers.csv"),
    ]


def test_menu_parsing_stops_at_matching_end_tag(spark):
    format_option = '<option value="https://a/US_{}.zip">'.format
    html = f"""<div id=dynamic_select_button><DIV>Year<div></div></DIV><divider>
        <select>{format_option(2000)}</select></div ><div>{format_option(2001)}</div>"""
    pages_df = make_landed_files(spark, make_download("tri_index", "a", html))
    assert collect_values(links.discover_links(pages_df), "target") == ["2000"]


def properties(*entries):
    return json.dumps({"PropertyTable": {"Properties": list(entries)}})


def test_structure_lookup_falls_back_only_on_404(spark):
    smiles_payload = properties({"CanonicalSMILES": "C/C=C\\C"})
    responses_df = make_landed_files(
        spark,
        make_download(
            structures.BY_RN, "1", properties({"CID": 1}, {"CanonicalSMILES": "later"})
        ),
        make_download(structures.BY_RN, "2", "", status=404),
        make_download(structures.BY_RN, "3", smiles_payload),
        make_download(structures.BY_RN, "3", smiles_payload, status=503, on=1),
        *(
            make_download(structures.BY_REGISTRY_ID, key, smiles_payload)
            for key in "1234"
        ),
        make_download(
            structures.DETAILS, "2", '{"results": [{"structureDetails": {"s": "c"}}]}'
        ),
    )
    assert collect_rows(structures.look_up_structures(responses_df)) == [
        ("1", structures.BY_RN, None),
        ("2", structures.BY_REGISTRY_ID, "C/C=C\\C"),
        ("3", None, None),
    ]
    assert collect_rows(structures.compare_structures(responses_df)) == [
        ("2", 200, "c", False)
    ]


def test_extracts_downloaded_files_from_folder(spark, tmp_path):
    (tmp_path / "US_3b_1999.txt").write_text(
        "header\n" + make_tri_line(SEWAGE_LAYOUT, potw_total="3")
    )
    files_df = downloads.ingest_folder(spark, str(tmp_path), "tri_file", "US_*.txt")
    lines_df = tri_files.extract_tri_files(files_df).rows
    assert collect_rows(lines_df, "file_year", "potw_total") == [(1999, "3")]


def test_extracts_files_from_yearly_archive(spark, workspace):
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", ZIP_DEFLATED) as archive:
        archive.writestr("US_1a_1999.txt", "another kind of report")
        archive.writestr(
            "data/US_3b_1999.txt",
            "header\n" + make_tri_line(SEWAGE_LAYOUT, potw_total="3"),
        )
    contents = {
        "whole.zip": zip_buffer.getvalue(),
        "cut.zip": zip_buffer.getvalue()[:99],
        "none.zip": None,
    }
    landed_df = make_landed_files(
        spark, *(make_download("tri_archive", *entry) for entry in contents.items())
    )
    files_df = archives.unpack_archives(landed_df).publish(workspace)
    assert files_df.dtypes == landed_df.dtypes
    assert collect_values(files_df, "request_key") == ["whole.zip/data/US_3b_1999.txt"]
    assert collect_values(tri_files.extract_tri_files(files_df).rows, "potw_total") == [
        "3"
    ]
    assert collect_values(workspace.quarantine(), "file_id") == [2, 3]


def test_reads_csv_code_list_and_validates_header(spark, tmp_path):
    csv_path = tmp_path / "npi_substances.csv"
    csv_path.write_text(
        'national_substance_id,national_substance_name,cas_number\n1,"a, b",007\n'
    )
    assert collect_rows(read_input(spark, str(tmp_path), "npi_substances")) == [
        (1, "a, b", "007")
    ]
    csv_path.write_text(
        "national_substance_id,cas_number,national_substance_name\n1,007,a\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_input(spark, str(tmp_path), "npi_substances").collect()
