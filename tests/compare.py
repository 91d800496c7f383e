"""Helpers for comparing Spark results with DuckDB and plain Python reference results."""

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd

from gearpulse.schemas import TABLE_SCHEMAS


def run_sql(data_dir, sql):
    """Run a DuckDB query on the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, data_dir, sql):
    """Assert that ``df`` has the query's columns, types and rows, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point rounding errors."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def auroc(scores, is_positive):
    """Compute AUROC using the rank-sum formula."""
    ranks = pd.Series(list(scores)).rank()
    positive_ranks = ranks[[bool(flag) for flag in is_positive]]
    n_positive = len(positive_ranks)
    n_negative = len(ranks) - len(positive_ranks)
    return (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_physical_plan(df):
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _to_tuples(table):
    return zip(*(column.to_pylist() for column in table.columns))


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
