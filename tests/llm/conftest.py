"""Fixtures for corpus data directories."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, write_corpus


@pytest.fixture(scope="session")
def corpus_dirs(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> list[str]:
    """Return three corpus directories: realistic, edge-case (including duplicate and very long texts) and empty."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 60_000),
        *EDGE_CASE_TEXTS,
        generate_text(1, 300),
        f"{generate_text(2, 40)} {generate_text(3, 30)}",
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        texts,
        [*EDGE_CASE_TEXTS, generate_text(3, 30)],
    )
    return [
        data_dir,
        edge_case_dir,
        write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], []),
    ]
