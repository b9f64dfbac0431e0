"""Read landing folders as streaming sources. Files must be added atomically, by renaming them into place."""

from pyspark.sql import DataFrame

from wardledger.schemas import SCHEMAS
from wardledger.sources.report_files import TEXT_READ_OPTIONS, parse_site_lines
from wardledger.storage.folders import Folder

# Limit the batch size when processing a backlog. Raise maxFileAge because by default Spark skips files more than a
# week older than the newest one, and a moved file keeps its modification time.
LANDING_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxBytesPerTrigger": str(256 * 2**30),
    "maxFileAge": "36500d",
}


def read_table_stream(landing: Folder, table: str) -> DataFrame:
    """Stream a known table's Parquet files using its declared schema."""
    return (
        landing.spark.readStream.schema(SCHEMAS[table])
        .options(**LANDING_OPTIONS)
        .parquet(landing.path)
    )


def read_site_file_stream(landing: Folder) -> DataFrame:
    """Stream the sites' standard report files, parsing each line into six string columns plus ``file_name``."""
    return parse_site_lines(
        landing.spark.readStream.options(**LANDING_OPTIONS).text(
            landing.path, **TEXT_READ_OPTIONS
        )
    )
