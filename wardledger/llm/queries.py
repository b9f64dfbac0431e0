"""Queries that apply the corpus operators to full tables in a data directory, using the settings in ``recipe``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm import recipe
from wardledger.llm.exact_dedup import find_duplicate_groups, fold_ascii_case
from wardledger.llm.language_id import fit_language_model
from wardledger.llm.mixing import sample_copy_counts, word_count
from wardledger.llm.near_dedup import cluster_near_duplicates
from wardledger.llm.quality import fit_quality_model
from wardledger.llm.top_k import quantize, top_k_search
from wardledger.llm.toxicity import fit_toxicity_model
from wardledger.llm.training import assign_fold
from wardledger.llm.warc.archive import WarcArchive
from wardledger.llm.warc.pages import archive_pages, read_pages
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import materialize, create_scratch_folder


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by inner product, quantizing in steps of 1/256."""
    embeddings = Tables(spark, data_dir).as_stored("embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read them back and return each page's record metadata and full payload size and digest."""
    archive = WarcArchive(create_scratch_folder(spark, "archive"))
    archive_pages(
        Tables(spark, data_dir).as_stored("pages"), archive, "pages", datetime.now(UTC)
    )
    size = F.length("payload").cast("bigint")
    digest = F.sha2("payload", 256)
    payload_cols = size.alias("payload_bytes"), digest.alias("payload_digest")
    return read_pages(archive).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents whose five-word shingles have a similarity of at least 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk in training sequences of 4,096 tokens."""
    return recipe.build_packing_manifest(_read_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and score all documents."""
    docs = _read_documents(spark, data_dir)
    labels = Tables(spark, data_dir).as_stored("labels")
    model = fit_quality_model(docs, recipe.get_training_labels(labels, "quality"))
    return _predict_labels(docs, model.score("text"), recipe.QUALITY_THRESHOLD)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the term-based toxicity classifier and score all documents."""
    docs = _read_documents(spark, data_dir)
    labels = Tables(spark, data_dir).as_stored("labels")
    model = fit_toxicity_model(docs, recipe.get_training_labels(labels, "toxic"))
    return _predict_labels(docs, model.score("text"), recipe.TOXICITY_THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's size and target."""
    sizes_df = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    sampled_df = sample_copy_counts(
        sizes_df, recipe.compute_mix_targets(sizes_df, "size"), "size"
    )
    return sampled_df.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        F.expr("size * copies").alias("taken"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the language identifier and predict each document's nearest language, flagging low-confidence results."""
    docs = _read_documents(spark, data_dir)
    fold = assign_fold("doc_id", recipe.LANGUAGE_FOLDS)
    model = fit_language_model(docs.filter(fold != recipe.HELD_OUT_LANGUAGE_FOLD))
    is_held_out = fold.eqNullSafe(recipe.HELD_OUT_LANGUAGE_FOLD)
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions_df.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "language", "lang_pred"
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is the one to keep."""
    normalized_text = fold_ascii_case(F.coalesce("text", F.lit("")))
    docs = _read_documents(spark, data_dir).select(
        "doc_id", normalized_text.alias("text")
    )
    return find_duplicate_groups(
        docs, keep="largest", carry=[F.sha2("text", 256).alias("text_sha256")]
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).as_stored("documents")


def _predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    is_held_out = assign_fold("doc_id", recipe.LABEL_FOLDS).eqNullSafe(
        recipe.HELD_OUT_LABEL_FOLD
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
