"""Unpack landed zip archives, the format in which the yearly US files are published."""

from __future__ import annotations

import re
from collections.abc import Iterator
from io import BytesIO
from zipfile import BadZipFile, ZipFile
from zlib import error as DeflateError

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.screening import RowValidator, all_not_null
from wastetrail.sources.downloads import get_latest_downloads
from wastetrail.storage.workspace import StageOutput

TRI_ARCHIVE = "tri_archive"
TRI_MEMBER_PATTERN = r"US_3[abc]_[0-9]{4}\.txt$"


def unpack_archives(
    landed: DataFrame,
    source: str = TRI_ARCHIVE,
    member_pattern: str = TRI_MEMBER_PATTERN,
    target_source: str = "tri_file",
) -> StageOutput:
    """Extract matching members of each archive's latest download as ``target_source`` downloads.

    A member's request key is ``<archive request key>/<member name>``. A corrupt archive yields no
    members and is quarantined.
    """

    @F.udtf(returnType="member string, member_content binary")
    class ExtractMembers:
        def eval(
            self, content: bytes | None
        ) -> Iterator[tuple[str | None, bytes | None]]:
            try:
                with ZipFile(BytesIO(content or b"")) as archive:
                    matching_names = {
                        name
                        for name in archive.namelist()
                        if re.search(member_pattern, name)
                    }
                    members = [
                        (name, archive.read(name)) for name in sorted(matching_names)
                    ]
            except (BadZipFile, DeflateError):
                members = [(None, None)]
            yield from members

    unpacked_df = get_latest_downloads(landed, source).lateralJoin(
        ExtractMembers(F.col("content").outer())
    )
    validation_rules = {"damaged_archive": all_not_null("member")}
    validator = RowValidator(
        unpacked_df.drop("content"), quarantine_unless=validation_rules
    )
    downloads_df = validator.kept().select(
        F.xxhash64("file_id", "member").alias("file_id"),
        F.lit(target_source).alias("source"),
        F.concat_ws("/", "request_key", "member").alias("request_key"),
        "fetched_at",
        "http_status",
        F.col("member_content").alias("content"),
    )
    return StageOutput(
        "unpacked_files", downloads_df, validator.quarantined("unpack", "file_id")
    )
