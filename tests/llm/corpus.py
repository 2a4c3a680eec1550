"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row digest key size draw rate copies count node leader bands segment slot term start end "
    "score label verdict parts edits spans rules recipe chunks kept ids own license a.b"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random text from a 1,000-word vocabulary."""
    return " ".join(
        f"w{n}" for n in random.Random(seed).choices(range(1000), k=n_words)
    )


LONG_TEXT = generate_text(120_000, seed=999_999)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \n\t", "a"),
    (None, generate_text(30, 1), "b"),
    (None, generate_text(30, 2), None),
    (4, generate_text(30, 2), "b"),
    (5, generate_text(40, 3), "b"),
    (5, generate_text(40, 3), "b"),
    (5, generate_text(40, 4), "é"),
    (6, "Ünï 𝒸ode 字 \x00 end", "é"),
    (7, LONG_TEXT, "a"),
    (8, LONG_TEXT + " tail", "a"),
    (-(2**63), "one", "Z"),
]


def documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a three-partition DataFrame from ``(doc_id, text[, source])`` rows."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, and a map that cannot be sorted or grouped."""
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("k"), lit("v"))})


def assert_extra_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input schema and that the extra columns are unchanged."""
    assert result_df.dtypes == input_df.dtypes
    assert all(
        row[name] == "extra"
        for row in result_df.collect()
        for name in CONFLICTING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not [marker for marker in ("Python", "Pandas", "InArrow") if marker in plan]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "conversations"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql).to_arrow_table()
