import pytest

from tests.llm.corpora import SyntheticCorpus


@pytest.fixture(scope="session")
def corpus(tmp_path_factory) -> SyntheticCorpus:
    return SyntheticCorpus(tmp_path_factory.mktemp("corpus"))
