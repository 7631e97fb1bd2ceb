"""Tests for the fact table's size on disk, which determines the cost of every rewrite."""

import pyarrow.parquet as pq

from starledger.plans.facts import STORED_COLUMNS, open_fact_table
from tests.support import assert_same_rows, list_data_files


def test_sorted_ids_compress_well_and_pyarrow_reads_same_rows(spark, tmp_path):
    expr_by_column = {
        "trade_bk": "id",
        "account_id": "id",
        "account_sk": "md5(string(id))",
    }
    select_exprs = [
        f"{expr_by_column.get(name, 'NULL')} AS {name}" for name in STORED_COLUMNS
    ]
    table = open_fact_table(spark, str(tmp_path))
    table.replace(spark.range(0, 20_000, 1, 1).selectExpr(*select_exprs), gathered=True)
    (data_file,) = list_data_files(table.path)
    parquet_file = pq.ParquetFile(data_file)
    column_metadata = dict(
        zip(STORED_COLUMNS, parquet_file.metadata.row_group(0).to_dict()["columns"])
    )
    assert all(
        column_metadata[name]["total_compressed_size"] < 2000
        for name in ("trade_bk", "account_id")
    )
    assert_same_rows(table.read(), parquet_file.read())
