"""Extract chemical structures (SMILES strings) from the landed responses of two lookup services."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.codes import translate
from wastetrail.functions.payloads import parse_strict_json, decode_utf8
from wastetrail.operators.ranking import last_per_key
from wastetrail.sources.downloads import ATTEMPT_ORDER, HTTP_NOT_FOUND, HTTP_OK

BY_RN = "structure_by_rn"
BY_REGISTRY_ID = "structure_by_registry_id"
DETAILS = "structure_details"

# Request path template for each lookup; # is the placeholder for the CAS number.
REQUEST_PATHS = {
    BY_RN: "compound/xref/RN/#/property/CanonicalSMILES/JSON",
    BY_REGISTRY_ID: "compound/xref/RegistryID/#/property/CanonicalSMILES/JSON",
    DETAILS: "rn/equals/#?data=smiles",
}

_PROPERTY_SCHEMA = "PropertyTable struct<Properties: array<string>>"
_DETAILS_SCHEMA = "results array<string>"


def look_up_structures(landed: DataFrame) -> DataFrame:
    """Return the primary service's structure per requested CAS number, and which lookup answered.

    Fall back to the registry id lookup only if the latest lookup by CAS number returned 404. A
    successful response without a structure still counts as an answer.
    """
    rn_responses = _get_latest_responses(landed, BY_RN, _extract_property_smiles())
    registry_id_responses = _get_latest_responses(
        landed, BY_REGISTRY_ID, _extract_property_smiles()
    )
    fallback = registry_id_responses.toDF(
        "cas_number", "fallback_status", "fallback_smiles"
    )
    rn_succeeded = F.col("http_status") == HTTP_OK
    use_fallback = (F.col("http_status") == HTTP_NOT_FOUND) & (
        F.col("fallback_status") == HTTP_OK
    )
    return rn_responses.join(fallback, "cas_number", "left").select(
        "cas_number",
        F.when(rn_succeeded, BY_RN)
        .when(use_fallback, BY_REGISTRY_ID)
        .alias("answered_by"),
        F.when(use_fallback, F.col("fallback_smiles"))
        .otherwise(F.col("smiles"))
        .alias("smiles"),
    )


def compare_structures(landed: DataFrame) -> DataFrame:
    """Return the secondary service's structures and whether each matches the primary service's."""
    primary = look_up_structures(landed).select(
        "cas_number", F.col("smiles").alias("other")
    )
    joined = _get_latest_responses(landed, DETAILS, _extract_details_smiles()).join(
        primary, "cas_number", "left"
    )
    return joined.withColumn("agrees", F.col("smiles") == F.col("other")).drop("other")


def find_pending_requests(records: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the pending lookups for the reported CAS numbers. HTTP 200 and 404 are not retried."""
    cas_counts = records.where("cas_number IS NOT NULL").groupBy("cas_number").count()
    responses = landed.where(F.col("source").isin(*REQUEST_PATHS))
    final_responses = responses.where(
        F.col("http_status").isin(HTTP_OK, HTTP_NOT_FOUND)
    )
    best_statuses = [
        F.min(F.when(F.col("source") == source, F.col("http_status"))).alias(source)
        for source in REQUEST_PATHS
    ]
    statuses_by_cas = final_responses.groupBy(
        F.col("request_key").alias("cas_number")
    ).agg(*best_statuses)
    pending_sources = F.array(
        F.when(F.col(BY_RN).isNull(), BY_RN),
        F.when(
            F.col(BY_REGISTRY_ID).isNull() & (F.col(BY_RN) == HTTP_NOT_FOUND),
            BY_REGISTRY_ID,
        ),
        F.when(F.col(DETAILS).isNull(), DETAILS),
    )
    path = F.replace(translate("source", REQUEST_PATHS), F.lit("#"), "cas_number")
    return (
        cas_counts.join(statuses_by_cas, "cas_number", "left")
        .withColumn("source", F.explode(F.array_compact(pending_sources)))
        .select(
            "cas_number",
            "source",
            path.alias("request_path"),
            F.col("count").alias("records"),
        )
    )


def _get_latest_responses(landed: DataFrame, source: str, smiles: Column) -> DataFrame:
    """Return the status and structure of the latest response per CAS number, successful or not."""
    responses = landed.where(F.col("source") == source).select(
        F.col("request_key").alias("cas_number"),
        "http_status",
        F.when(F.col("http_status") == HTTP_OK, smiles).alias("smiles"),
        *ATTEMPT_ORDER,
    )
    return last_per_key(responses, ["cas_number"], ATTEMPT_ORDER).drop(*ATTEMPT_ORDER)


def _extract_property_smiles() -> Column:
    response = parse_strict_json(decode_utf8("content"), _PROPERTY_SCHEMA)
    first_property = F.get(response["PropertyTable"]["Properties"], 0)
    return F.get_json_object(first_property, "$.CanonicalSMILES")


def _extract_details_smiles() -> Column:
    response = parse_strict_json(decode_utf8("content"), _DETAILS_SCHEMA)
    return F.get_json_object(F.get(response["results"], 0), "$.structureDetails.s")
