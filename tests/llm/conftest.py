import pytest
from hypothesis import settings

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, read_rows, write_corpus

# Disable the deadline because a test's first example may have to load a vocabulary.
settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")


@pytest.fixture(scope="session")
def sample_corpus(data_dir, tmp_path_factory):
    """Write the sample corpus plus edge-case texts and one very long document, and return its path."""
    source_dir = f"{data_dir}/sf0.01"
    extra_rows = [
        (-i, text, None)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 60_000)], 1
        )
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        read_rows(source_dir, "documents", "doc_id", "text", "source") + extra_rows,
        read_rows(source_dir, "labels", "doc_id", "toxic"),
        read_rows(source_dir, "benchmark", "item_id", "text"),
    )


@pytest.fixture(scope="session")
def sample_rows(sample_corpus):
    return read_rows(sample_corpus, "documents", "doc_id", "text")
