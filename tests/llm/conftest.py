import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus_dir(tiny_dir, tmp_path_factory) -> str:
    """Write empty tables with the corpus schemas and return their directory."""
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{tiny_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)
