"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory. The
first four filter documents and preserve the schema; the last one packs the remaining documents.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.llm import settings
from wastetrail.llm.decontamination import drop_contaminated
from wastetrail.llm.language import UNDETERMINED, fit_language_model
from wastetrail.llm.packing import chunk_documents, pack_best_fit
from wastetrail.llm.quality import fit_quality_model, text_statistics
from wastetrail.llm.simhash import drop_near_duplicates
from wastetrail.llm.tables import read_table
from wastetrail.llm.training import in_fold
from wastetrail.storage.scratch import materialise
from wastetrail.storage.workspace import Run


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language ID score.

    The model is trained on the documents' own ``lang`` labels. Unlabelled documents are classified
    by their text like any other; if no document has a label, all documents are dropped.
    """
    model = fit_language_model(docs.where(~in_fold(settings.CLASSIFIER_FOLD)))
    prediction = model.identify("text")
    is_known = prediction["lang_pred"] != UNDETERMINED
    return docs.where(is_known & (prediction["score"] >= settings.MIN_LANGUAGE_SCORE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Keep all if there are no labels."""
    labels = read_table(spark, sf_dir, "labels").where(
        ~in_fold(settings.CLASSIFIER_FOLD)
    )
    statistics = text_statistics("text")
    features_df = materialise(docs.select("doc_id", statistics.alias("statistics")))
    model = fit_quality_model(features_df, labels)
    return docs.where(model.score(statistics) >= settings.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest doc_id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence.

    A null or empty text yields a single chunk containing only the end token. Use
    ``packing.assemble_sequences`` to concatenate the chunks into one row per sequence.
    """
    length = settings.SEQUENCE_LENGTH
    chunks_df = chunk_documents(docs, settings.text_encoder(), length, settings.END_ID)
    return pack_best_fit(chunks_df.withColumn("ids_crc32", F.crc32("ids")), length)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on the corpus, each reading the Parquet output of the previous stage.

    Each stage's output is published as a table named after the stage. Pass the ``output_dir`` and
    ``run_id`` of an interrupted run to resume after its last completed stage.
    """
    pipeline_run = Run.at(spark, output_dir, run_id)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_table = pipeline_run.workspace.table(name)
        pipeline_run.step(
            name, lambda: output_table.replace(stage(spark, docs, sf_dir))
        )
        docs = output_table.read()
    return docs
