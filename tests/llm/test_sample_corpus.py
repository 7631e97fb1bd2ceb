"""End-to-end tests on the sample corpus: parity with reference SQL and shuffle loss recovery."""

from importlib import resources

import duckdb
import pyarrow as pa
import pytest

from starledger.llm.corpus import read_table
from starledger.llm.mixing import training_mix
from starledger.llm.quality import document_quality
from starledger.llm.scoring import score_documents
from starledger.llm.warc import archive_pages
from tests.support import assert_same_rows, large_scale_session


def scores_in_small_blocks(spark, corpus_dir):
    return score_documents(
        read_table(spark, corpus_dir, "documents"), block_bytes=30_000
    )


@pytest.mark.parametrize("job", [document_quality, archive_pages])
def test_job_matches_reference_sql(spark, small_dir, job):
    query = (
        resources.files("starledger.llm") / "sql" / f"{job.__name__}.sql"
    ).read_text()
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    actual = job(spark, small_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", [training_mix, scores_in_small_blocks])
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_dir, job):
    session = large_scale_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_env = spark.sparkContext._jsc.sc().env()
    rows = []
    for row in job(session, small_dir).toLocalIterator():
        if len(rows) == 50:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows.append(row)
    assert_same_rows(rows, job(spark, small_dir))
