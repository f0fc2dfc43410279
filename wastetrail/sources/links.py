"""Extract download links from the registers' index pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.payloads import (
    extract_html_attribute,
    extract_html_element_body,
    extract_html_tags,
    strip_html_non_content,
    decode_utf8,
)
from wastetrail.functions.text import regexp_extract_or_null
from wastetrail.operators.ranking import last_per_key
from wastetrail.sources.downloads import get_latest_downloads

TRI_INDEX = "tri_index"
NPRI_INDEX = "npri_index"

# HTML selectors and URL patterns for the data links. Each pattern's capture group is the target.
TRI_MENU_ID = "dynamic_select_button"
TRI_ARCHIVE_PATTERN = r"(?s)^(?=https://).*/US_([0-9]{4})\.zip\z"
NPRI_LINK_TITLES = ("Resource 5", "Resource 6")
NPRI_TABLE_PATTERN = r"/NPRI_(disposals|transfers)\.csv\z"


def discover_links(landed: DataFrame) -> DataFrame:
    """Return the last link on each index page for each US year and each Canadian table."""
    pages = get_latest_downloads(landed, TRI_INDEX, NPRI_INDEX)
    html = strip_html_non_content(decode_utf8("content"))
    is_tri = F.col("source") == TRI_INDEX
    urls = F.when(is_tri, _extract_menu_values(html)).otherwise(
        _extract_resource_links(html)
    )
    target = F.when(
        is_tri, regexp_extract_or_null("url", TRI_ARCHIVE_PATTERN)
    ).otherwise(regexp_extract_or_null("url", NPRI_TABLE_PATTERN))
    links = (
        pages.select("file_id", "source", F.posexplode(urls).alias("place", "url"))
        .select("file_id", "source", target.alias("target"), "url", "place")
        .where(F.col("target").isNotNull())
    )
    return last_per_key(links, ["file_id", "target"], ["place"]).drop("place")


def _extract_menu_values(html: Column) -> Column:
    options = extract_html_tags(extract_html_element_body(html, TRI_MENU_ID), "option")
    return F.transform(options, lambda tag: extract_html_attribute(tag, "value"))


def _extract_resource_links(html: Column) -> Column:
    def is_resource(tag: Column) -> Column:
        return extract_html_attribute(tag, "title").isin(*NPRI_LINK_TITLES)

    resource_tags = F.filter(extract_html_tags(html, "a"), is_resource)
    return F.transform(resource_tags, lambda tag: extract_html_attribute(tag, "href"))
