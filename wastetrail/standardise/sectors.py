"""Map national industry codes to divisions of the international classification (ISIC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wastetrail.functions.numbers import parse_number
from wastetrail.functions.text import capitalise, digits_only, strip_whitespace
from wastetrail.operators.ranking import first_per_key
from wastetrail.registers import classification_for_country
from wastetrail.sources.inputs import read_input

SECTOR_MAP_TABLE = "sector_map"
SECTOR_KEY = ["classification", "national_sector_code"]


def clean_concordance(concordance: DataFrame) -> DataFrame:
    """Return national-to-ISIC links with valid numeric codes, normalised titles and a division."""
    links = concordance.where(F.col("kind") == "isic").select(
        "line_no",
        "classification",
        digits_only("from_code").try_cast("int").alias("national_sector_code"),
        capitalise(strip_whitespace("from_title")).alias("national_sector_name"),
        digits_only("to_code").try_cast("int").alias("isic_code"),
    )
    # The integer cast drops the leading zero from class codes in divisions 01 to 09.
    digits = F.col("isic_code").cast("string")
    division = F.left(digits, F.when(F.length(digits) == 4, 2).otherwise(1)).cast("int")
    valid_links = links.where("national_sector_code > 0 AND isic_code > 0")
    return valid_links.withColumn("division", division)


def standardise_sectors(records: DataFrame, concordance: DataFrame) -> DataFrame:
    """Map each reported sector to its most frequent division, with one row per sector name.

    Sectors missing from the concordance are kept with a null division. The row with
    ``match_rank`` 1 is the one joined to records.
    """
    reported_sectors = (
        records.where(F.col("national_sector_code").isNotNull())
        .select("country", "national_sector_code")
        .distinct()
        .select(
            classification_for_country("country").alias("classification"),
            "national_sector_code",
        )
    )
    divisions_by_name = (
        clean_concordance(concordance)
        .groupBy(*SECTOR_KEY, "national_sector_name")
        .agg(
            F.mode("division", deterministic=True).alias("division"),
            F.min("isic_code").alias("isic_code"),
            F.min("line_no").alias("line_no"),
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*SECTOR_KEY).orderBy("isic_code", "line_no")
    )
    division = F.when(F.col("national_sector_name").isNotNull(), F.col("division"))
    return (
        reported_sectors.join(divisions_by_name, SECTOR_KEY, "left")
        .withColumns({"match_rank": rank, "generic_sector_code": division})
        .join(get_divisions(concordance), "generic_sector_code", "left")
        .select(
            *SECTOR_KEY,
            "match_rank",
            "national_sector_name",
            "generic_sector_code",
            "generic_sector_name",
        )
    )


def read_sector_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector map from the staged records in ``data_dir``."""
    return standardise_sectors(
        read_input(spark, data_dir, "staged_records"),
        read_input(spark, data_dir, "sector_concordance"),
    )


def get_divisions(concordance: DataFrame) -> DataFrame:
    """Return each division's name and section letter, taken from its first concordance line."""
    divisions = concordance.where(F.col("kind") == "division").select(
        parse_number("from_code", "int").alias("generic_sector_code"),
        F.col("from_title").alias("generic_sector_name"),
        F.col("to_code").alias("section"),
        "line_no",
    )
    return first_per_key(divisions, ["generic_sector_code"], ["line_no"]).drop(
        "line_no"
    )
