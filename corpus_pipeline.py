"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: the session, the previous stage's output, and the input table directory. All
stages except the last preserve the ``documents`` schema. Settings are defined in ``wardledger.llm.recipe``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from wardledger.llm import recipe
from wardledger.llm.exact_dedup import drop_exact_duplicates, fold_ascii_case
from wardledger.llm.mixing import mix_sources, word_count
from wardledger.llm.near_dedup import drop_near_duplicates
from wardledger.llm.toxicity import fit_toxicity_model
from wardledger.session import build_session
from wardledger.sources.tables import Tables
from wardledger.storage.scratch import storing_only_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    tables = Tables(spark, sf_dir)
    model = fit_toxicity_model(
        tables.as_stored("documents"),
        recipe.get_training_labels(tables.as_stored("labels"), "toxic"),
    )
    return docs.filter(model.score("text") < recipe.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the document with the smallest id."""
    return drop_exact_duplicates(docs, fold_ascii_case("text"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word count. Repeated documents keep their id."""
    return mix_sources(
        docs, recipe.compute_mix_targets(docs, word_count("text")), word_count("text")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including repeats, to a position in a training sequence."""
    return recipe.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = Tables(spark, sf_dir).as_stored("documents")
    for _, stage in STAGES:
        docs = storing_only_result(stage)(spark, docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into a manifest of packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the manifest")
    args = parser.parse_args()
    with build_session() as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
