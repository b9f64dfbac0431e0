"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

A delta is a document's counts with a sign: +1 for an insert and -1 for a delete. A revision is both, so it can also
move a document to another source, language or tokenizer. All measures are additive, so a batch's cost depends only on
its own documents and the corpus is never rescanned.

Null sources and languages form their own groups. A null text counts as a document with zero tokens. Every row is
counted, including duplicates, and other columns are ignored.
"""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.llm.tokenizing import Tokenizer
from wardledger.operators.frames import create_empty_df
from wardledger.storage.folders import Folder

KEY_COLUMNS = ("source", "lang", "tokenizer_version")
MEASURE_COLUMNS = ("documents", "tokens", "text_bytes")
SCHEMA = ", ".join(
    [
        *(f"{key} string" for key in KEY_COLUMNS),
        *(f"{measure} bigint" for measure in MEASURE_COLUMNS),
    ]
)


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    text_col: str = "text",
    source_col: str = "source",
    lang_col: str = "lang",
) -> DataFrame:
    """Return one row of keys and measures per document, usable as an insert delta."""
    return docs.select(
        F.col(source_col).cast("string"),
        F.col(lang_col).cast("string"),
        F.lit(tokenizer.version),
        F.lit(1).cast("bigint"),
        tokenizer.count(text_col),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint"),
    ).toDF(*KEY_COLUMNS, *MEASURE_COLUMNS)


def deleted(counts_df: DataFrame) -> DataFrame:
    """Negate document counts to produce a delete delta."""
    return counts_df.select(
        *KEY_COLUMNS, *((-F.col(measure)).alias(measure) for measure in MEASURE_COLUMNS)
    )


def compute_revision_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the delta that replaces documents' previous counts with their new counts."""
    return deleted(before_df).unionByName(
        after_df.select(*KEY_COLUMNS, *MEASURE_COLUMNS)
    )


class TokenLedger:
    """A folder of numbered commits, each holding the net delta of one batch. Supports only one writer at a time.

    A commit is published by a single rename to a name containing its batch id's hash, so a batch is applied exactly
    once despite retries or failures. Totals are snapshotted every ``snapshot_every`` commits to bound the read cost.
    """

    def __init__(self, folder: Folder, snapshot_every: int = 16) -> None:
        self.folder = folder
        self.snapshot_every = snapshot_every

    def commit(self, deltas_df: DataFrame, batch_id: str | int) -> bool:
        """Commit a batch and return True, or return False if its id is already committed. Usable in ``foreachBatch``."""
        batch_hash = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        commits = self._commits()
        if any(name.endswith(batch_hash) for name in commits):
            return False
        commit_number = len(commits) + 1
        with self.folder.draft() as staging_dir:
            _aggregate_deltas(deltas_df).write.parquet(
                self.folder.path_of(f"{staging_dir}/delta")
            )
            if commit_number % self.snapshot_every == 0:
                totals_df = self._sum([*self._parts(commits), f"{staging_dir}/delta"])
                totals_df.write.parquet(self.folder.path_of(f"{staging_dir}/totals"))
            self.folder.move(staging_dir, f"commit-{commit_number:09d}-{batch_hash}")
        return True

    def totals(self, after_commits: int | None = None) -> DataFrame:
        """Return the current totals, or the totals as of ``after_commits`` commits. All-zero groups are omitted."""
        return self._sum(self._parts(self._commits()[:after_commits]))

    def _commits(self) -> list[str]:
        return self.folder.names("commit-*")

    def _parts(self, commits: list[str]) -> list[str]:
        """Return the paths of the latest snapshot in ``commits`` and all subsequent deltas."""
        delta_paths = []
        for commit in reversed(commits):
            if self.folder.exists(f"{commit}/totals"):
                return [f"{commit}/totals", *delta_paths]
            delta_paths.append(f"{commit}/delta")
        return delta_paths

    def _sum(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.folder.spark, SCHEMA)
        return _aggregate_deltas(
            self.folder.spark.read.schema(SCHEMA).parquet(
                *map(self.folder.path_of, paths)
            )
        )


def _aggregate_deltas(deltas_df: DataFrame) -> DataFrame:
    totals_df = deltas_df.groupBy(*KEY_COLUMNS).agg(
        *(F.sum(measure).alias(measure) for measure in MEASURE_COLUMNS)
    )
    return totals_df.filter(
        " OR ".join(f"{measure} <> 0" for measure in MEASURE_COLUMNS)
    )
