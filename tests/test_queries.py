"""Compare each catalog query with its reference SQL, where one exists."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.samples import EDGE_CASE_ROWS, create_arrow_table
from tonegauge.plans import catalog
from tonegauge.sources.tables import table_path

QUERIES = catalog.discover_queries()
SQL_FILES = catalog.discover_sql_files()


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    """Return the path to a copy of the smallest sample dataset with edge-case rows appended to every table."""
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(table_path(f"{data_root}/sf0.001", name))
        pq.write_table(
            pa.concat_tables([sample, create_arrow_table(rows, sample.schema)]),
            table_path(tables_dir, name),
        )
    return tables_dir


@pytest.fixture(autouse=True)
def awkward_time_zone(set_conf):
    """Set a session time zone with daylight saving and a half-hour offset to verify that results stay in UTC."""
    set_conf("spark.sql.session.timeZone", "America/St_Johns")


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL_FILES.keys()))
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        catalog.render_duckdb_sql(SQL_FILES[name]),
        data_dir,
    )


def test_ingested_posts_match_reference_sql_excluding_generated_ids(spark, data_dir):
    posts = (
        QUERIES["job_ingest_submissions"](spark, data_dir)
        .where("tweet_id IS NOT NULL")
        .drop("tweet_id")
    )
    assert_matches_sql(
        posts, catalog.render_duckdb_sql(SQL_FILES["ingested_posts"]), data_dir
    )
