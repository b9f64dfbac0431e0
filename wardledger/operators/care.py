"""Combine the care tables into a single DataFrame."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardledger.operators.frames import union_all
from wardledger.schemas import CARE_TABLE_ID_COLUMNS


def union_care_records(sources: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union care tables into ``source_table``, ``row_id`` and the given columns. Duplicates are not removed."""
    return union_all(
        df.select(
            F.lit(table).alias("source_table"),
            F.col(CARE_TABLE_ID_COLUMNS[table]).alias("row_id"),
            *columns
        )
        for table, df in sources.items()
    )
