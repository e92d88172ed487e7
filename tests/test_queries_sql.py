"""Every query that SQL can state, checked against its DuckDB version at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from wordtally.plans import documents, line_counts, line_table


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


def test_documents_histogram_known_values(spark, tiny_dir):
    got = {r.category: r.cnt for r in documents.documents_length_histogram(spark, tiny_dir).collect()}
    assert got == {"Short words": 38617, "Medium words": 25756, "Long words": 12109, "Extra-long words": 2565}


def test_unreadable_records_report(spark, small_dir, con, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/file_lines.parquet")
    files = spark.read.parquet(f"{small_dir}/corpus_files.parquet")
    _, unreadable = line_table.write_line_table(lines, files, str(tmp_path / "table"))
    sql = (
        "WITH recs AS (SELECT DISTINCT file_id, byte_offset, line FROM file_lines), "
        "kept AS (SELECT f.corpus, r.* FROM recs r LEFT JOIN corpus_files f USING (file_id) "
        "WHERE NOT coalesce(starts_with(f.file_name, '_') OR starts_with(f.file_name, '.'), false)), "
        "numbered AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY byte_offset) AS line_no FROM kept) "
        "SELECT corpus, file_id, line_no, byte_offset, 'unreadable' AS reason FROM numbered WHERE line IS NULL"
    )
    assert_same(unreadable, con, sql)
