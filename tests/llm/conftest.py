"""Documents that several tests share."""

import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))

from brute import SCHEMA


def made_up_texts():
    """Texts invented for the test: copies, shared passages, blanks, other scripts, one long text."""
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    passage = text(45)
    texts = [text(draw.randint(1, 120)) for _ in range(40)]
    texts += [f"{text(15)}\n{passage}  {text(9)}." for _ in range(6)] + [texts[3], texts[3], texts[5] + " end"]
    texts += [None, "", " \n\t ", "One", "a b", "naïve café Ünïcode Ж \U0001f600!", "x" * 300, (text(12) + "\n") * 4]
    texts += ["don't  stop\r\n\r\n 42nd's #$% <|endoftext|>", text(4000) + " " + passage, "　 wide \u0085 space"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", [None, "b", "a", "ä", "c"][i % 5], 9, "o", 1) for i, t in texts.items()]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    """Repeated rows, null ids and nulls in every column."""
    rows = [(1, "a b c " * 30, "en", "s", 1, None, 1)] * 3 + [(1, "other words here", None, None, None, None, None)]
    rows += [(None, "a b c " * 30, None, "s", None, None, None), (None, None, None, None, None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)
