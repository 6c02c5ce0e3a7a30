"""Compare each query with its reference SQL, where it has one, on sample, edge-case and empty datasets."""

import re
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone

import duckdb
import pytest

from keyloom.queries.catalog import build_query_registry, get_reference_sql
from keyloom.queries.dataset import SCHEMAS
from tests.odd_data import PAGES, make_edge_case_tables, write_data_folder

QUERIES = build_query_registry()
QUERIES_WITH_SQL = [
    name for name in QUERIES.names() if get_reference_sql(QUERIES.get(name))
]


@pytest.fixture(scope="module")
def datasets(spark, strained, sample_folder, tmp_path_factory):
    edge_cases = make_edge_case_tables()
    export_time = datetime(2024, 3, 8, tzinfo=timezone.utc)
    edge_cases["page_puts"] += [
        (900 + n, export_time + timedelta(microseconds=n), 20 + n, PAGES[n])
        for n in (-1, 0, 1)
    ]
    return {
        "sample": (spark, sample_folder),
        "odd": (
            strained,
            write_data_folder(tmp_path_factory.mktemp("odd"), edge_cases),
        ),
        "empty": (spark, write_data_folder(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def results(request, datasets):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES.get(name)(*datasets[dataset]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["dataset"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def normalize_column_types(table):
    """Return column types without engine-specific details: time zones, and list element names and nullability."""
    return [
        re.sub(r", tz=[^\]]+|\w+: | not null", "", str(data_type))
        for data_type in table.schema.types
    ]


def sorted_rows(table):
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    rows = [tuple(map(strip_timezone, row.values())) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


@pytest.mark.parametrize("dataset", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, dataset, datasets, results):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                f"{datasets[dataset][1]}/{table}.parquet"
            ).create_view(table)
        expected = connection.sql(get_reference_sql(QUERIES.get(name))).to_arrow_table()

    actual = results[name, dataset].result()

    assert actual.column_names == expected.column_names
    assert normalize_column_types(actual) == normalize_column_types(expected)
    assert dataset == "empty" or expected.num_rows > 0
    assert sorted_rows(actual) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in sorted_rows(expected)
    ]
