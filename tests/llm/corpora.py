"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
SYLLABLES = {
    "north": "ka ti ro mu sen vel dor an ik ul".split(),
    "south": "bé ço pha zi gué lou ña ye xo fè".split(),
    "east": "да не ро ми ст ов ка ли шу пе".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row hash content number size count first component node bands bucket key id rank length offset
    label draw rate target copies document piece order weight digest payload head tokens _salt _word _bits""".split()


def words(seed: object, n_words: int, language: str = "north") -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]


def generate_text(seed: object, n_words: int, language: str = "north") -> str:
    """Generate a space-separated string of seeded random words."""
    return " ".join(words(seed, n_words, language))


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition the DataFrame and add columns whose names collide with the operators' internal columns."""
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.repartition(3).withColumns(extra_columns)


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    return add_conflicting_columns(frame(spark, "doc_id bigint, text string", rows))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each corpus table."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection
