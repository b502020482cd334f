import pytest

from relaylens.llm.bpe import Vocabulary
from relaylens.session import scoped_settings
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


@pytest.fixture(autouse=True)
def few_tasks(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return ``make_edge_case_rows`` plus columns that collide with the operators' own columns."""
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    with_conflicting_columns(documents(spark, make_edge_case_rows())).write.parquet(
        path
    )
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_file()
