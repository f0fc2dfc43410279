"""Parsers for downloaded payloads stored in a column, where Spark's file readers can't be used."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wastetrail.functions.text import as_column, regexp_extract_or_null, empty_to_null

# Possessive quantifiers let the JVM regex engine match in linear time and constant stack space.
_CSV_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_CSV_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'

_HTML_VALUE = r"""(?>"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_HTML_ATTRIBUTE = rf"[\s/]*+[^\s=/<>]++(?:\s*+=\s*+{_HTML_VALUE})?+"
_HTML_TAG_SUFFIX = rf"(?=[\s/>])(?:{_HTML_ATTRIBUTE})*+[\s/]*+>"
_HTML_NON_CONTENT = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)"

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(as_column(content).cast("string"))


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, skipping empty lines and preserving quoted line breaks."""
    record_pattern = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern)), "")


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into still-quoted fields. Unlike ``from_csv``, exposes the field count."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CSV_FIELD})"))


def csv_value(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    inner = F.regexp_replace(field, f'^"({_CSV_QUOTED_TEXT})"?', "$1")
    unquoted = F.replace(inner, F.lit('""'), F.lit('"'))
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse exactly one JSON value, returning null if it is truncated or has trailing content.

    ``from_json`` alone returns partial results for a malformed document. To detect this, the text
    is placed at the start of a JSON array and must parse as exactly one element.
    """
    is_single_value = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.when(is_single_value, F.from_json(text, schema, STRICT_JSON_OPTIONS))


def strip_html_non_content(html: Column | str) -> Column:
    """Remove comments, scripts and style sheets from an HTML page."""
    return F.regexp_replace(html, _HTML_NON_CONTENT, "")


def extract_html_element_body(html: Column | str, element_id: str) -> Column:
    """Extract the content of the element with this id, up to its matching end tag or page end."""
    id_pattern = rf"""(["']?){re.escape(element_id)}\2(?![\w-])"""
    pattern = rf"(?s)<(\w++){_attribute_prefix_pattern('id')}{id_pattern}(.*)"
    tag = regexp_extract_or_null(html, pattern, 1)
    tail = regexp_extract_or_null(html, pattern, 3)
    # Every segment after the first begins with a start or end tag with the element's tag name.
    segments = F.split(tail, F.concat(F.lit("(?i)(?=</?"), tag, F.lit(r"[\s/>])")))

    def accumulate(acc: Column, segment: Column) -> Column:
        depth = acc["depth"] + F.when(segment.startswith("</"), -1).otherwise(1)
        length = acc["length"] + F.when(depth > 0, F.length(segment)).otherwise(0)
        is_closed = (acc["depth"] == 0) & (acc["length"] > 0)
        return F.when(is_closed, acc).otherwise(_depth_length_struct(depth, length))

    return F.left(
        tail,
        F.aggregate(segments, _depth_length_struct(F.lit(0), F.lit(0)), accumulate)[
            "length"
        ],
    )


def _depth_length_struct(depth: Column, length: Column) -> Column:
    return F.struct(depth.alias("depth"), length.alias("length"))


def extract_html_tags(html: Column | str, name: str) -> Column:
    """Extract all start tags with the given name, in document order."""
    return F.regexp_extract_all(html, F.lit(f"<(?i:{name}){_HTML_TAG_SUFFIX}"), 0)


def extract_html_attribute(tag: Column | str, name: str) -> Column:
    """Extract a raw attribute value from a start tag, in any quoting style; null if absent."""
    value = F.regexp_extract(
        tag, rf"^<\w++{_attribute_prefix_pattern(name)}({_HTML_VALUE})", 1
    )
    return regexp_extract_or_null(value, r"""(?s)^(["']?)(.*)\1\z""", 2)


def _attribute_prefix_pattern(name: str) -> str:
    """Build a regex that skips other attributes and stops at the value of attribute ``name``."""
    name_pattern = rf"[\s/]*+(?i:{name})\s*+=\s*+"
    return f"(?:(?!{name_pattern}){_HTML_ATTRIBUTE})*+{name_pattern}"
