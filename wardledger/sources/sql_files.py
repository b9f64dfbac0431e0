"""Run SQL files with ``{name}`` placeholders. Values are bound as parameters, never interpolated into the SQL."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardledger.errors import UsageError

QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT_RE = re.compile(
    rf"({QUOTED_PATTERN}|/\*\+.*?\*/)|--[^\n]*|/\*.*?\*/", re.DOTALL
)
_STATEMENT_RE = re.compile(rf"(?:{QUOTED_PATTERN}|[^;])+", re.DOTALL)
_PLACEHOLDER_RE = re.compile(
    rf"""(?:\b(?:DATE|TIMESTAMP)\s+(?='))?(['"]?)\{{(\w+)\}}\1|{QUOTED_PATTERN}""",
    re.DOTALL | re.IGNORECASE,
)


def read_statements(path: str | Path) -> list[str]:
    """Split a SQL file into statements, stripping comments. Semicolons in quotes or comments are not delimiters."""
    sql = _COMMENT_RE.sub(
        lambda match: match[1] or " ", Path(path).read_text(encoding="utf-8")
    )
    return [
        statement.strip()
        for statement in _STATEMENT_RE.findall(sql)
        if statement.strip()
    ]


def read_query(path: str | Path) -> str:
    """Read the query from a report file, which must contain exactly one statement."""
    statements = read_statements(path)
    if len(statements) != 1:
        raise UsageError(f"{path} must hold exactly one query, not {len(statements)}")
    return statements[0]


def fill(statement: str, expressions: Mapping[str, str]) -> str:
    """Replace each ``{name}`` or ``'{name}'`` placeholder with a parameter marker or column name."""

    def replace_placeholder(match: re.Match) -> str:
        name = match[2]
        if name in expressions:
            return expressions[name]
        if name is not None and not match[1]:
            raise UsageError(
                f"unknown placeholder {{{name}}}; expected one of {sorted(expressions)}"
            )
        if any(f"{{{placeholder}}}" in match[0] for placeholder in expressions):
            return _build_concat_expression(match[0], expressions)
        return match[0]

    return _PLACEHOLDER_RE.sub(replace_placeholder, statement)


def _build_concat_expression(literal: str, expressions: Mapping[str, str]) -> str:
    """Convert a string literal such as ``'{end_date} 23:59:59'`` into a ``concat`` expression."""
    quote = literal[0]
    for name, expression in expressions.items():
        literal = literal.replace(
            f"{{{name}}}", f"{quote}, CAST({expression} AS STRING), {quote}"
        )
    return f"concat({literal})"


def run_statement(
    spark: SparkSession, statement: str, parameters: Mapping[str, object]
) -> DataFrame:
    """Run one statement with its placeholders bound to values."""
    return spark.sql(
        fill(statement, {name: f":{name}" for name in parameters}), dict(parameters)
    )


def run_script(
    spark: SparkSession, path: str | Path, parameters: Mapping[str, object]
) -> None:
    """Run a file's statements sequentially in the same session, stopping at the first failure."""
    for statement in read_statements(path):
        run_statement(spark, statement, parameters)


@contextmanager
def sql_scope(
    spark: SparkSession, views: Mapping[str, DataFrame], database: str | None = None
) -> Iterator[None]:
    """Register DataFrames as temp views and optionally set the current database. Restore the session on exit."""
    catalog = spark.catalog
    previous_database = catalog.currentDatabase()
    existing_names = filter(catalog.tableExists, views)
    shadowed_views = {
        name: spark.table(name)
        for name in existing_names
        if catalog.getTable(name).isTemporary
    }
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        catalog.setCurrentDatabase(database or previous_database)
        yield
    finally:
        catalog.setCurrentDatabase(previous_database)
        for name in views:
            catalog.dropTempView(name)
        for name, df in shadowed_views.items():
            df.createTempView(name)
