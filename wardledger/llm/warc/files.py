"""Read and write standard WARC files to exchange records with other tools."""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardledger.llm.warc.archive import RECORD_END
from wardledger.storage.shipping import ship_package

GZIP_MAGIC = b"\x1f\x8b"
RECORD_BATCH_SIZE = 256
CONTENT_LENGTH_PATTERN = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
HTTP_CONTENT_TYPE_PATTERN = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)


def write_warc_files(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the ``record`` column to a new folder, one WARC file per task. Spark's text writer preserves the bytes."""
    unterminated_record = F.substr(
        "record", F.lit(1), F.length("record") - len(RECORD_END)
    ).cast("string")
    records.select(unterminated_record).write.text(
        path, compression=compression, lineSep=RECORD_END.decode()
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``head`` and ``payload`` from plain or gzipped files of up to 2 GB. Fails on corrupt files."""
    ship_package(spark)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                for records in batched(
                    split_records(content.as_py(), file_path.as_py()), RECORD_BATCH_SIZE
                ):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*records, strict=True))),
                        names=["head", "payload"],
                    )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_batches, "head binary, payload binary")


def split_records(content: bytes, file_path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's head and payload from one file. Records are split by declared length, never by content."""
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(GZIP_MAGIC)
        else io.BytesIO(content)
    )
    while header := stream.readline():
        while not header.endswith(RECORD_END) and (line := stream.readline()):
            header += line
        length_match = CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if (
            not header.startswith(b"WARC/")
            or not length_match
            or stream.read(len(RECORD_END)) != RECORD_END
        ):
            raise ValueError(
                f"{file_path} has a damaged record before byte {stream.tell()}"
            )
        http_header, separator, payload = (
            block.partition(RECORD_END)
            if HTTP_CONTENT_TYPE_PATTERN.search(header)
            else (b"", b"", block)
        )
        yield header + http_header + separator, payload
