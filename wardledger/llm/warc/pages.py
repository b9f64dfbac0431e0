"""Archive crawled pages as WARC response and revisit records.

Null HTML becomes an empty payload, and a null or empty URL is recorded as ``about:blank``. Control characters and
spaces in a URL are percent-encoded, so no URL can break a header. Null ids sort last, and rows that tie for the
smallest id of a payload all become responses. Other columns are ignored.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardledger.llm.warc.archive import WarcArchive, get_header_field, sha256
from wardledger.operators.joins import join_splitting_hot_keys
from wardledger.storage.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# WARC extension fields that hold the source page ids.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"


def archive_pages(
    pages: DataFrame,
    archive: WarcArchive,
    batch_id: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = 100,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> bool:
    """Write a batch with one record per page, unless the batch already exists in the archive.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id becomes the
    response and the others become revisits. Smaller payloads are not worth a reference, so they are always responses.
    """
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    normalized_df = pages.select(id_col, _target_uri(F.col(url_col)), payload).toDF(
        "page_id", "uri", "payload"
    )
    metadata_df = normalized_df.select(
        "page_id",
        "uri",
        sha256("payload").alias("digest"),
        F.length("payload").alias("size"),
    )
    captures = materialize(
        metadata_df.withColumn("number", F.monotonically_increasing_id())
    )
    first_capture = F.min(
        F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "uri", "number")
    )
    digest_groups = captures.filter(F.col("size") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = materialize(
        digest_groups.agg(first_capture.alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined_df = join_splitting_hot_keys(captures, originals, ["digest"], "left")
    is_inline = F.col("original").isNull() | F.col("original.page_id").eqNullSafe(
        F.col("page_id")
    )
    heads = joined_df.withColumn("inline", is_inline).withColumn(
        "head", _head(batch_id, captured_at)
    )
    return archive.store(heads, normalized_df.select("payload"), batch_id)


def read_pages(archive: WarcArchive) -> DataFrame:
    """Return each record's ``page_id``, ``url``, ``record_type``, ``refers_to`` page id and full ``payload``."""
    return archive.records().select(
        get_header_field("head", PAGE_ID).cast("bigint").alias("page_id"),
        get_header_field("head", "WARC-Target-URI").alias("url"),
        get_header_field("head", "WARC-Type").alias("record_type"),
        get_header_field("head", REFERS_TO_PAGE_ID).cast("bigint").alias("refers_to"),
        "payload",
    )


def _head(batch_id: str, captured_at: datetime) -> Column:
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_header = F.concat(
        F.lit(HTTP_HEADER), F.col("size").cast("string"), F.lit("\r\n\r\n")
    )
    is_revisit = ~F.col("inline")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        PAGE_ID: F.col("page_id"),
        "WARC-Record-ID": _record_id(batch_id, F.col("number")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id(batch_id, F.col("original.number"))
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        REFERS_TO_PAGE_ID: F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _record_id(batch_id: str, row_id: Column) -> Column:
    """Return a name-based UUID that is unique per record, even for duplicate rows."""
    name_hash = F.md5(F.concat_ws("/", F.lit(batch_id), row_id, F.hex("digest")))
    return F.regexp_replace(
        name_hash, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    def escape_char(char: Column) -> Column:
        percent_encoded = F.concat(F.lit("%"), F.hex(char))
        return F.when(char.rlike(unsafe_pattern), percent_encoded).otherwise(char)

    unsafe_pattern = r"[\x00-\x20\x7F]"
    escaped_url = F.when(
        url.rlike(unsafe_pattern),
        F.array_join(F.transform(F.split(url, ""), escape_char), ""),
    ).otherwise(url)
    return F.when(url != "", escaped_url).otherwise("about:blank")
