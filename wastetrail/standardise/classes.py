"""Map national transfer classes to generic ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.operators.ranking import first_per_key
from wastetrail.operators.reshape import fill_backward

TRANSFER_CLASS_KEY = ["register", "national_transfer_class_name"]


def prepare_classes(crosswalk: DataFrame) -> DataFrame:
    """Return the crosswalk rows that have a generic class, with the class comment backfilled.

    The crosswalk gives each comment once, on a later line of its class, hence the backward fill.
    """
    mapped = crosswalk.where(F.col("generic_transfer_class_id").isNotNull())
    return fill_backward(
        mapped, ["generic_transfer_class_id"], "line_no", "generic_comment"
    )


def deduplicate_classes(crosswalk: DataFrame) -> DataFrame:
    """Keep the first prepared row per register and class name; it maps all matching records."""
    return first_per_key(prepare_classes(crosswalk), TRANSFER_CLASS_KEY, ["line_no"])
