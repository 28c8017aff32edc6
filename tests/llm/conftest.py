"""Shared corpus and vocabulary fixtures."""

import pyarrow.parquet as pq
import pytest

from asknown.llm.vocabulary import Vocabulary, tokenizer_file


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_rank_file(tokenizer_file("byte_bpe_50k.tiktoken"))
