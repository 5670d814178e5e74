import os
from pathlib import Path

import pytest

# Python workers import the package too; the session starts after this file is read.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made up for the tests: prose with copies, near copies, a shared passage, and odd rows.
PASSAGE = "the quick brown fox jumps over the lazy dog while seven small birds watch from a tall green tree"
TEXTS = [
    f"Once there was a farm by the river. {PASSAGE} and then night fell.",
    f"An entirely different start, but {PASSAGE}\nwith another end.",
    "short text", "", None, "   \t\n ", f"Once there was a farm by the river. {PASSAGE} and then night fell.",
    f"{PASSAGE} {PASSAGE}", "word " * 60, "Ünïcödé   spaces kept 日本語 🙂 don't stop.\n\n\nNew part, here", "x" * 5000,
    "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 40,
]


@pytest.fixture(scope="session")
def texts():
    return TEXTS


@pytest.fixture(scope="session")
def docs(spark):
    """Odd documents, two of them repeated whole, one without any value but its id."""
    rows = [(3 * i + 1, t, "en", f"s{i % 2}" if i % 5 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[3], (99, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
