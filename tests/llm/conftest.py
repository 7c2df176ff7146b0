import pytest

from adrank.llm.corpus import Corpus
from tests.llm.corpora import documents, edge_case_rows, with_conflicting_columns


@pytest.fixture(scope="session")
def corpus(sample):
    return Corpus(sample.spark, sample.folder)


@pytest.fixture(scope="session")
def odd_documents(spark):
    return with_conflicting_columns(documents(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
