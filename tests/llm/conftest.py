import os
import random

import pytest

from made_up_texts import paragraph

# Texts, chats and personal data in this folder are made up for the tests.


@pytest.fixture(scope="session")
def texts() -> dict:
    """Documents by id: ordinary ones, exact and near copies, shared lines, and odd ones."""
    rng = random.Random(11)
    shared = [paragraph(rng, 6) for _ in range(3)]
    made = ["\n".join(paragraph(rng, 3) for _ in range(rng.randint(1, 5))) for _ in range(60)]
    made += [made[3], made[3], made[4].replace("ba", "bo", 1), made[5] + " Ende."]
    made += [made[i] + "\n " + shared[i % 3].upper() + "\t\nx" for i in range(10, 28)]
    made += [made[i] + " " + shared[i % 3] + " " + made[i + 1] for i in range(30, 36)]
    made += [None, "", " ", "\n", "\n\n a \n", "a", "a\x1cb\x85c", "x " * 3000, "Wort" * 4000, "😀 Σ é İ <|endoftext|> &lt; <", "a  b\t\tc"]
    made.append("\n".join(paragraph(rng, 2) for _ in range(400)))
    return dict(enumerate(made, start=5))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with columns whose names could clash with those of the operators."""
    rows = [(i, t, "xx", "s", len(t or ""), "other", 1) for i, t in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, `keep` string, `rank` int"
    return spark.createDataFrame(rows, schema).repartition(5)


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
