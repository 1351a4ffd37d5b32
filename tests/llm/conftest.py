"""Small tables for the corpus operators; all texts in these tests are made up."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def word_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with an extra column that is named like an internal one."""

    def make(texts):
        rows = [(i, t, "x") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, word string")

    return make


SENTENCES = [
    "The harbour was quiet when the first boats came back from the night.",
    "Nobody had counted the crates, so the clerk started again at the top.",
    "A letter from the north lay unopened on the table for eleven days.",
    "They painted the fence green, then blue, and in the end left it bare.",
]


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Ordinary, empty, null, repeated, very long and unusual texts."""
    return [
        "\n".join(SENTENCES), None, "", " \t\n", "\n".join(SENTENCES), " ".join(SENTENCES) * 400, "don't İSTANBUL ΣΑΣ é 日本語 🙂",
        "x<|endoftext|>y a\x1cb 12345 !!!", "one two", "ONE TWO", "home | about | news | help | shop | jobs | login",
    ]
