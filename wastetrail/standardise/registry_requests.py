"""Build the list of pending lookup requests for the substance registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wastetrail.functions.codes import translate

# Request path template for each lookup type; # is the placeholder for the lookup value.
REQUEST_PATHS = {
    "id": "substance/alt_id/#/alt_id_type/22?qualifier=exact",
    "name": "substance/name/#?excludeSynonyms=true",
    "cas": "substance/cas/#?qualifier=exact",
}


def get_pending_requests(
    resolved_substances: DataFrame, substance_map: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row per pending lookup, with the number of substances that need it.

    US substances in ``resolved_substances`` with no registry match are looked up by id and by name.
    Variants in ``substance_map`` with no generic name are looked up by CAS number. Any registry
    match completes a lookup, even if the matched entry lacks the required field.
    """
    id_and_name_lookups = resolved_substances.where("matched_by = 'none'").selectExpr(
        "stack(2, 'id', national_substance_id, 'name', lookup_name) AS (lookup, lookup_value)"
    )
    cas_lookups = (
        substance_map.where("generic_substance_name IS NULL AND cas_number IS NOT NULL")
        .join(registry, "cas_number", "left_anti")
        .selectExpr("'cas' AS lookup", "cas_number AS lookup_value")
    )
    path = F.replace(translate("lookup", REQUEST_PATHS), F.lit("#"), "lookup_value")
    return (
        id_and_name_lookups.unionByName(cas_lookups)
        .groupBy("lookup", "lookup_value")
        .agg(path.alias("request_path"), F.count("*").alias("substances"))
    )
