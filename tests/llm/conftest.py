"""Fixtures for the corpus operators: a session, and a maker of small document tables with odd rows."""

from __future__ import annotations

import os
import random

import pytest

from richlens.session import local_session

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string"


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="richlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sf():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def table(spark):
    """Documents of the given texts, numbered from 1, with a further column named ``id``."""
    return lambda texts, lang="en": spark.createDataFrame(
        [(k, text, lang, None, len(text or ""), "x") for k, text in enumerate(texts, 1)], DOCUMENTS)


@pytest.fixture(scope="session")
def prose():
    """Made-up sentences: the same seed gives the same words."""
    def make(seed: int, words: int) -> list[str]:
        draw = random.Random(seed)
        return ["".join(draw.choice("bdfklmnprst") + draw.choice("aeiou") for _ in range(draw.randint(1, 4))) for _ in range(words)]
    return make


ODD_TEXTS = [None, "", "   \n", "one", "One", "É è 日本 😀\u00a0x  y", "x" * 300_000, "a b " * 60_000, "\\ </turn> <turn ", "same words here again now", "same words here again now"]
