"""Explicit schemas for the input tables. Schema inference is never used."""

from __future__ import annotations

from wastetrail.sources.tri_layouts import AMOUNT_AND_BASIS_COLUMNS

SCHEMAS = {
    "landed_files": """
        file_id bigint, source string, request_key string, fetched_at timestamp,
        http_status int, content binary""",
    "tri_reports": """
        document_id bigint, source_file string, landed_at timestamp, reporting_year int,
        national_facility_id string, facility_name string, national_sector_code int,
        national_substance_id string, national_substance_name string, units string,
        site_id bigint, receiver_site_id bigint,"""
    + ", ".join(f"{name} string" for name in AMOUNT_AND_BASIS_COLUMNS),
    "npri_reports": """
        national_facility_id string, source_file string, landed_at timestamp, reporting_year int,
        national_sector_code int, national_substance_id string, national_substance_name string,
        group_name string, national_transfer_class_name string, quantity double, units string,
        basis string""",
    "npi_transfers": """
        record_id bigint, landed_at timestamp, report_period string, national_facility_id string,
        national_sector_code int, national_substance_id bigint,
        national_transfer_class_name string, transfer_amount_kg double, basis string""",
    "npi_substances": """
        national_substance_id bigint, national_substance_name string, cas_number string""",
    "staged_records": """
        line_id bigint, landed_at timestamp, country string, reporting_year int,
        national_facility_id string, national_sector_code int, national_substance_id string,
        national_substance_name string, national_transfer_class_name string,
        transfer_amount_kg double, reliability_score int, cas_number string""",
    "transfer_facts": """
        reporting_year int, transfer_amount_kg double, reliability_score int,
        generic_transfer_class_name string, generic_substance_name string,
        generic_sector_name string, country string""",
    "class_crosswalk": """
        line_no bigint, register string, national_transfer_class_id string,
        national_transfer_class_name string, national_generic_transfer_class_id bigint,
        generic_transfer_class_id string, generic_transfer_class_name string,
        hierarchy_name string, generic_comment string, register_comment string""",
    "substance_crosswalk": """
        line_no bigint, register string, national_substance_id string,
        national_substance_name string, generic_substance_id string,
        generic_substance_name string, cas_number string""",
    "category_members": """
        line_no bigint, generic_substance_id string, generic_substance_name string,
        chemical_in_category_cas string, chemical_in_category_name string""",
    "substance_registry": """
        entry_no bigint, alt_id string, alt_id_type string, substance_name string,
        cas_number string, systematic_name string""",
    "sector_concordance": """
        line_no bigint, kind string, classification string, from_year int, from_code string,
        from_title string, to_code string, to_title string""",
}
