"""Production settings for the standard corpus, shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.mixing import (
    assign_round_robin_weights,
    compute_source_sizes,
    compute_source_targets,
)
from wardledger.llm.packing import tokenize_and_chunk, pack_chunks
from wardledger.llm.tokenizing import Tokenizer
from wardledger.llm.training import assign_fold

# Minimum scores (inclusive) for classifying a document as high quality or toxic.
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.3

# Documents are assigned to folds by id. One fold is held out from training for model evaluation.
LABEL_FOLDS, HELD_OUT_LABEL_FOLD = 4, 2
LANGUAGE_FOLDS, HELD_OUT_LANGUAGE_FOLD = 5, 0

SOURCE_WEIGHTS = (3, 1, 2)
MIX_RATIO = 1.5
MOST_REPEATS = 2

TRAINING_TOKENIZER = "word_bpe_49k.json"
WINDOW = 4096
END_ID = 2


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``label_col`` as ``label``, excluding the held-out fold."""
    train_df = labels.filter(assign_fold("doc_id", LABEL_FOLDS) != HELD_OUT_LABEL_FOLD)
    return train_df.select("doc_id", F.col(label_col).alias("label"))


def compute_mix_targets(docs: DataFrame, size: Column | str) -> DataFrame:
    """Compute the target size and repetition rate of each source."""
    return compute_source_targets(
        assign_round_robin_weights(compute_source_sizes(docs, size), SOURCE_WEIGHTS),
        MIX_RATIO,
        MOST_REPEATS,
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    chunks_df = tokenize_and_chunk(
        docs, Tokenizer.load(TRAINING_TOKENIZER), WINDOW, END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens"), WINDOW
    )
