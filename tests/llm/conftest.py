import os

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "...", "a", "Ünï cödé", "one two three", "one two three", "one  two\tthree", "x" * 70_000 + " end"]


@pytest.fixture(scope="session")
def shared(spark, tmp_path_factory):
    """A session whose jobs have a shared folder."""
    spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return spark


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd(shared):
    """Documents with odd texts, a missing id, and columns named like those of the results."""
    rows = [(i, text, "kept", i) for i, text in enumerate(ODD_TEXTS)] + [(None, "one two three", None, None)]
    return shared.createDataFrame(rows, "doc_id long, text string, ids string, n long")


@pytest.fixture(scope="session")
def none(odd):
    return odd.where("doc_id < 0")
