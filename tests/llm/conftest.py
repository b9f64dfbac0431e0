"""Fixtures that provide directories of corpus tables."""

import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests.llm.corpora import SCHEMAS, add_conflicting_columns, frame, generate_text


def _write(spark: SparkSession, path: Path, tables: Mapping[str, Sequence]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            add_conflicting_columns(
                frame(spark, schema, tables.get(name, []))
            ).toArrow(),
            path / f"{name}.parquet",
        )
    return str(path)


@pytest.fixture(scope="session")
def odd_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write synthetic tables with nulls in every column, empty and very long texts, ties, duplicates and extra columns."""
    texts = [
        None,
        "",
        " \t\n",
        "123 !?",
        "É",
        "é",
        "Same Text",
        "same text",
        "<|endoftext|>",
        generate_text("long", 60_000),
    ]
    texts += [generate_text(seed, 60) for seed in range(20)]
    languages = ("aa", "bb", None)
    sources = ("x", "Y", "", None)
    documents = [
        (n, text, languages[n % 3], sources[n % 4], None)
        for n, text in enumerate(texts)
    ]
    documents += [
        documents[7],
        documents[12],
        (None, "same text", "aa", "x", 9),
        (None, None, None, None, None),
    ]
    labels = [(n, n % 2, int(n % 5 == 0)) for n in range(40)] + [
        (3, 0, 1),
        (4, None, None),
        (None, 1, 1),
    ]
    bodies = [
        None,
        "",
        "tiny",
        "tiny",
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        "\r\n\r\nWARC/1.1\r\n" * 90_000,
    ]
    pages = [
        (n, (None, "", "http://a.example/b c\r\nWARC-Type: x")[n % 3], html)
        for n, html in enumerate(bodies)
    ]
    pages += [
        pages[4],
        pages[5],
        (None, None, "é" * 50),
        (None, None, "z" * 100),
        (-7, None, bodies[-1]),
    ]
    rng = random.Random(0)
    embeddings = [
        (n, [rng.choice((-0.5, 0.0, 0.3)) for _ in range(3)]) for n in range(-60, 60)
    ]
    embeddings += [
        embeddings[10],
        (100, None),
        (150, [1.0, None, 1.0]),
        (200, [math.nan, 1.0, 1.0]),
    ]
    embeddings += [
        (201, [math.inf, 1.0, 1.0]),
        (None, [9.0, 9.0, 9.0]),
        (250, [0.0, 0.0, 0.0]),
    ]
    tables = {
        "documents": documents,
        "labels": labels,
        "pages": pages,
        "embeddings": embeddings,
    }
    return _write(spark, tmp_path_factory.mktemp("odd-corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write empty corpus tables."""
    return _write(spark, tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty corpus directories."""
    return request.getfixturevalue(f"{request.param}_dir")
