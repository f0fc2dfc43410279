"""Jobs that run each operator on a full table in a corpus directory, using production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wastetrail.llm import settings
from wastetrail.llm.chat import digest_conversations, format_conversations
from wastetrail.llm.decontamination import find_benchmark_items
from wastetrail.llm.kdtree import quantise, top_k
from wastetrail.llm.language import fit_language_model
from wastetrail.llm.lattice import adapt_to_corpus, load_subword_model
from wastetrail.llm.packing import assemble_sequences, chunk_documents, pack_best_fit
from wastetrail.llm.quality import fit_quality_model, text_statistics
from wastetrail.llm.simhash import find_near_duplicate_groups
from wastetrail.llm.tables import create_literal_table, read_table
from wastetrail.llm.tokens import vocabulary_path
from wastetrail.llm.toxicity import fit_severity_model
from wastetrail.llm.training import in_fold
from wastetrail.llm.url_filter import (
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)
from wastetrail.llm.word_counts import count_words, with_word_scores
from wastetrail.storage.scratch import materialise


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding", settings.VECTOR_SCALE).alias("vector")
    )
    queries = vectors.where(F.col("vec_id") % settings.QUERY_STRIDE == 0)
    return top_k(vectors, queries, settings.NUM_NEIGHBOURS)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as non-toxic (0), toxic (1) or severely toxic (2)."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(settings.CLASSIFIER_FOLD)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_severity_model(docs, labels, "toxic", split_top_grade=2)
    predictions_df = docs.select("doc_id", model.assess("text").alias("result"))
    return predictions_df.select("doc_id", "result.*")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each chunk with its checksum."""
    docs = read_table(spark, data_dir, "documents")
    sequence_length = settings.SEQUENCE_LENGTH
    chunks = chunk_documents(
        docs, settings.text_encoder(), sequence_length, settings.END_ID
    )
    return pack_best_fit(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), sequence_length
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each sequence with its token ids."""
    docs = read_table(spark, data_dir, "documents")
    sequence_length = settings.SEQUENCE_LENGTH
    chunks = chunk_documents(
        docs, settings.text_encoder(), sequence_length, settings.END_ID
    )
    return assemble_sequences(pack_best_fit(chunks, sequence_length))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 80% of the documents and predict the language of all of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(settings.CLASSIFIER_FOLD)
    model = fit_language_model(docs.where(~held_out))
    predictions_df = docs.select("doc_id", model.identify("text").alias("result"))
    return predictions_df.select("doc_id", held_out.alias("held_out"), "result.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to up to 10% of the item."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches_df = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return matches_df.select(
        "doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by the longest matching site ``rule``, falling back to a ``pattern``."""
    sites = create_literal_table(
        spark, ["verdict", "host", "path"], settings.SITE_RULES
    )
    block_rules = [("block", pattern) for pattern in settings.BLOCKED_PATTERNS]
    patterns = create_literal_table(spark, ["verdict", "pattern"], block_rules)
    rules = compile_site_rules(sites).unionByName(compile_pattern_rules(patterns))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).selectExpr(
        "page_id",
        "host",
        "path",
        "if(kind = 'site', rule, NULL) AS rule",
        "verdict",
        "if(kind = 'pattern', rule, NULL) AS pattern",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels of 80% of the documents and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(settings.CLASSIFIER_FOLD)
    features_df = materialise(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )
    model = fit_quality_model(
        features_df, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_df = features_df.select(
        "doc_id", held_out.alias("held_out"), model.score("statistics").alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= settings.MIN_QUALITY).cast("int")
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with subword lattice and word count models trained on 80% of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(settings.LIKELIHOOD_FOLD)
    counts = count_words(docs.where(~held_out))
    base_model = load_subword_model(vocabulary_path(settings.SUBWORD_FILE))
    score = adapt_to_corpus(base_model, counts).log10_probability("text")
    return with_word_scores(
        docs.select("doc_id", "text", score.alias("score")), counts
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(counts.token_count).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise the conversations, with a loss mask that selects the assistant's messages."""
    turns = read_table(spark, data_dir, "conversations")
    return format_conversations(turns, settings.chat_template())


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the conversations, decode them again, and hash the decoded output."""
    return digest_conversations(
        chat_examples(spark, data_dir), settings.chat_template()
    )
