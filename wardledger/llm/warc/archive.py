"""A content-addressed archive of WARC records.

A record is a *head* (its WARC header and any HTTP header, byte for byte) and a payload. Heads and payloads are stored
in two Parquet tables, with payloads deduplicated by SHA-256, and a join reconstructs the original records. Payloads
that share a digest are compared on write to detect collisions, and every payload's digest is verified on read.

A null payload is treated as empty. All records are kept, including duplicates. Reading an empty archive gives no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.sieve import split_by_bloom_filter
from wardledger.operators.frames import create_empty_df
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.storage.folders import Folder

# A head's ``digest`` identifies its full payload, which is part of the record itself only if ``inline`` is true.
TABLES = {
    "heads": "head binary, digest binary, inline boolean",
    "payloads": "digest binary, payload binary",
}
RECORD_END = b"\r\n\r\n"


def sha256(payload: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest used as a payload's storage key."""
    return F.unhex(F.sha2(payload, 256))


def get_header_field(head: Column | str, name: str) -> Column:
    """Return the value of a WARC header field, matching its name case-insensitively, or null if missing or empty."""
    warc_header = F.substring_index(F.concat(head).cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.trim(F.regexp_extract(warc_header, rf"(?i)\n{name}:([^\r\n]*)", 1)), F.lit("")
    )


class WarcArchive:
    """A folder of atomically committed batches. Supports only one writer at a time."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder

    def add(self, records: DataFrame, batch_id: str) -> bool:
        """Validate rows of ``head`` and ``payload`` and write them with :meth:`store`.

        A payload that does not match the SHA-256 in its header fails the batch. A revisit record that declares a digest
        is linked to that payload, whether it is archived in this batch, an earlier one or a later one.
        """
        normalized_df = records.select(
            "head", F.coalesce("payload", F.lit(b"")).alias("payload")
        )
        declared_hex = F.regexp_substr(
            get_header_field("head", "WARC-Payload-Digest"),
            F.lit(r"(?i)(?<=^sha256:)\w{64}$"),
        )
        declared_digest = F.unhex(declared_hex)
        actual_digest = sha256("payload")
        is_reference = (
            get_header_field("head", "WARC-Type").eqNullSafe("revisit")
            & declared_digest.isNotNull()
        )
        is_inline = ~is_reference | (F.length("payload") > 0)
        mismatch_error = F.raise_error(
            F.concat_ws(
                " ",
                F.lit("wrong digest in"),
                get_header_field("head", "WARC-Record-ID"),
            )
        )
        digest = (
            F.when(~is_inline, declared_digest)
            .when(declared_digest != actual_digest, mismatch_error)
            .otherwise(actual_digest)
        )
        classified_df = normalized_df.select(
            "head", "payload", digest.alias("digest"), is_inline.alias("inline")
        )
        return self.store(
            classified_df.drop("payload"),
            classified_df.filter("inline").select("payload"),
            batch_id,
        )

    def store(self, heads: DataFrame, payloads: DataFrame, batch_id: str) -> bool:
        """Write heads and the ``payload`` of each inline one. Return True if written, False if the batch already exists.

        Only payloads that may have a duplicate, in this batch or an earlier one, are shuffled.
        """
        if self.folder.exists(f"batch-{batch_id}"):
            return False
        with self.folder.draft() as staging_dir:
            stored_heads = self._write(
                heads.select("head", "digest", "inline"), f"{staging_dir}/heads"
            )
            existing_digests = self._read("payloads").select("digest")
            duplicate_digests = (
                stored_heads.select("digest")
                .union(existing_digests)
                .groupBy("digest")
                .count()
                .filter("count > 1")
            )
            hashed_df = payloads.select(sha256("payload").alias("digest"), "payload")
            possible_duplicates, unique_df = split_by_bloom_filter(
                hashed_df, duplicate_digests, "digest"
            )
            collision_error = F.raise_error(
                F.concat(F.lit("different payloads have the digest "), F.hex("digest"))
            )
            checked_payload = F.when(F.count("*") > 1, collision_error).otherwise(
                F.first("payload")
            )
            deduplicated_df = (
                possible_duplicates.distinct()
                .groupBy("digest")
                .agg(checked_payload.alias("payload"))
            )
            self._write(
                unique_df.union(
                    deduplicated_df.join(existing_digests, "digest", "left_anti")
                ),
                f"{staging_dir}/payloads",
            )
            self.folder.move(staging_dir, f"batch-{batch_id}")
        return True

    def payloads(self) -> DataFrame:
        """Return each ``digest`` with its ``payload``. Reading a corrupt payload raises an error."""
        corruption_error = F.raise_error(
            F.concat(F.lit("damaged payload "), F.hex("digest"))
        )
        verified_payload = F.when(
            sha256("payload") == F.col("digest"), F.col("payload")
        ).otherwise(corruption_error)
        return self._read("payloads").withColumn("payload", verified_payload)

    def records(self) -> DataFrame:
        """Return every original ``record`` with its ``head`` and its full ``payload``.

        A revisit record gets the payload it refers to, or null if that payload is not in the archive.
        """
        joined_df = join_splitting_hot_keys(
            self._read("heads"), self.payloads(), ["digest"], "left"
        )
        missing_error = F.raise_error(
            F.concat(F.lit("missing payload "), F.hex("digest"))
        )
        payload = F.when(
            F.col("inline"), F.coalesce("payload", missing_error)
        ).otherwise(F.col("payload"))
        record = F.concat(
            "head",
            F.when(F.col("inline"), payload).otherwise(F.lit(b"")),
            F.lit(RECORD_END),
        )
        return joined_df.select(
            record.alias("record"), "head", payload.alias("payload")
        )

    def _write(self, rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(self.folder.path_of(name), compression="zstd")
        return self.folder.spark.read.schema(rows.schema).parquet(
            self.folder.path_of(name)
        )

    def _read(self, table: str) -> DataFrame:
        paths = [
            self.folder.path_of(name) for name in self.folder.names(f"batch-*/{table}")
        ]
        spark = self.folder.spark
        return (
            spark.read.schema(TABLES[table]).parquet(*paths)
            if paths
            else create_empty_df(spark, TABLES[table])
        )
