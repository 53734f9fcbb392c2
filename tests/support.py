"""Helpers for building tables and comparing results."""

import collections
import contextlib
import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyweir.operators.skew import GROUP_ROWS_SETTING
from tallyweir.schemas import INPUT_SCHEMAS

# Force the large-input code paths: disable automatic broadcast joins and treat keys with over eight rows as skewed.
LARGE_INPUT_CONFIG = {
    GROUP_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
NOON = datetime.datetime(2025, 4, 1, 12)


def day(offset: int) -> datetime.date:
    return datetime.date(2025, 4, 1) + datetime.timedelta(days=offset)


@contextlib.contextmanager
def override_spark_conf(spark, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def create_arrow_table(records: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Dicts may omit columns.

    ``schema`` is either a DDL string or the name of an input table.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    record_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(record_dicts, arrow_schema)


def create_df(spark, records: list, schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(records, schema), INPUT_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, []), name), folder / f"{name}.parquet"
        )
    return str(folder)


def read_records(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def to_multiset(rows) -> collections.Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return collections.Counter(
        tuple(tuple(cell) if isinstance(cell, list) else cell for cell in row)
        for row in rows
    )


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
