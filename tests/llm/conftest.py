"""Fixtures for the corpus tests."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cauris.llm.corpus import TABLE_SCHEMAS
from cauris.operators.reports import create_literal_table
from tests.llm.texts import make_document


@pytest.fixture
def make_corpus(spark, tmp_path):
    """Return a factory that writes rows by table name to a data directory; omitted tables are empty."""

    def write_corpus(**tables: list[tuple]) -> str:
        data_dir = Path(tmp_path, f"corpus {len(list(tmp_path.iterdir()))}")
        data_dir.mkdir()
        for name, ddl in TABLE_SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet"
            )
        return str(data_dir)

    return write_corpus


@pytest.fixture
def docs(spark):
    """Return a factory that builds a documents DataFrame from texts, with IDs starting at 0."""

    def create_documents_df(*texts: str | None):
        rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
        return create_literal_table(spark, rows, TABLE_SCHEMAS["documents"])

    return create_documents_df


@pytest.fixture(scope="session")
def sample(sample_data) -> str:
    return str(sample_data / "sf0.01")
