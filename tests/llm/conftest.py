"""The session's checkpoint folder, and small documents made up for these tests."""

import os
from pathlib import Path

import pytest

from loadsentry.session import ensure_checkpoint_dir


@pytest.fixture(scope="session", autouse=True)
def checkpoint_dir(spark):
    ensure_checkpoint_dir(spark)


@pytest.fixture(scope="session")
def model() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


@pytest.fixture(scope="session")
def documents(spark):
    """Null, empty, blank, repeated and long texts, and columns whose names operators also use."""
    story = " ".join(f"word{i} is here" for i in range(400))
    texts = [None, "", " \n\t", "One line.", "One line.", story, story + " end", "Ünïcode ÉTÉ text", "a b c d e " * 40,
             "mixed *** ### text | with & signs"] + [f"document {i} tells of {i * 7} things and {i % 5} others today" for i in range(30)]
    rows = [(i, t, "en" if i % 3 else None, "s", -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_words int, score string")
