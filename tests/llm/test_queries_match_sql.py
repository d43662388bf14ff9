import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from trefoil.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.chat_transcripts: queries_sql.CHAT_TRANSCRIPTS_SQL,
    queries.warc_round_trip: queries_sql.ARCHIVED_PAGES_SQL,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP_SQL,
}
TABLES = ("conversations", "pages", "documents", "benchmark")


@pytest.fixture(scope="module")
def spoiled_dir(data_root, tmp_path_factory):
    """Write the sf0.001 tables with non-ID values randomly nulled or duplicated from the first row."""
    output_dir = tmp_path_factory.mktemp("spoiled")
    rng = random.Random(0)
    for name in TABLES:
        table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
        rows = table.to_pylist()
        for row in rows[1:]:
            for column in table.column_names[1:]:
                row[column] = rng.choices(
                    [row[column], rows[0][column], None], [6, 1, 1]
                )[0]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("folder", ["data_dir", "spoiled_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, folder):
    folder = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        assert_same_rows(
            query(spark, folder), connection.sql(REFERENCE_SQL[query]).to_arrow_table()
        )
