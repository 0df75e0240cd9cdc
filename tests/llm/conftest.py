import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    """The byte-level vocabulary file that the token operators are tested with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_texts():
    """Texts, made up for these tests, that are absent, empty, very long or oddly spaced."""
    return [None, "", " ", "a", "a  b", " a", "a ", "x\n y \n\n z", "<|endoftext|>a <|endoftext|>", "don't we'll 12 $$",
            "é" * 400, "a" * 20_000, "日本語 テキスト\r\n\r\n  x", "​ \x85 a\x1c b", "word " * 9_000, " " * 1_000_000 + "x", "a", "a"]
