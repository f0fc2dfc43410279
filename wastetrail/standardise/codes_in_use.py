"""Compute the distinct codes needed by the mappings and dimensions in one pass over the records."""

from __future__ import annotations

from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.storage.scratch import snapshot

_CODE_COLUMNS = {
    "places": ["national_facility_id", "national_sector_code"],
    "spellings": ["national_substance_id", "national_substance_name", "cas_number"],
    "classes": ["national_transfer_class_name"],
}


class DistinctCodes:
    """The distinct codes per country, including nulls, each with its minimum ``line_id``.

    The records are scanned once, on first access, and the result is cached.
    """

    def __init__(self, records: DataFrame) -> None:
        self._records = records

    def places(self) -> DataFrame:
        """Return the distinct combinations of facility and sector."""
        return self._listed("places")

    def spellings(self) -> DataFrame:
        """Return the distinct combinations of substance id, name and CAS number."""
        return self._listed("spellings")

    def classes(self) -> DataFrame:
        """Return the distinct transfer class names."""
        return self._listed("classes")

    def _listed(self, kind: str) -> DataFrame:
        return self._summary.where(F.col(kind)).select(
            "country", *_CODE_COLUMNS[kind], "line_id"
        )

    @cached_property
    def _summary(self) -> DataFrame:
        grouping_sets = [["country", *columns] for columns in _CODE_COLUMNS.values()]
        kind_flags = [
            (F.grouping(columns[0]) == 0).alias(kind)
            for kind, columns in _CODE_COLUMNS.items()
        ]
        grouped = self._records.groupingSets(
            grouping_sets, "country", *chain(*_CODE_COLUMNS.values())
        )
        return snapshot(
            grouped.agg(F.min("line_id").alias("line_id"), *kind_flags)
        ).rows
