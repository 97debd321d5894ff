import pytest

from shoptrail.llm import steps
from shoptrail.operators import skew
from tests.llm.support import edge_case_rows, generate_prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    items = [
        (1, generate_prose(2, 20)),
        (2, "one TWO"),
        (10, "ONE"),
        (3, None),
        (4, "..."),
        (5, "a a a a"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=edge_case_rows(), benchmark=items
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty corpora."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Force the large-input code paths by disabling broadcasts and salting hot keys."""
    monkeypatch.setattr(steps, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(skew, "MAX_SALTS", 3)
