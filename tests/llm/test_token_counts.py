import os

import pytest
import sentencepiece
from tokenizers import Tokenizer

from lakecurate.llm.token_counts import TokenCounter, token_counts

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def whole(path, texts):
    """Lengths by the file's own library, one whole text at a time."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return [len(model.encode(text)) for text in texts]
    model = Tokenizer.from_file(path)
    return [len(model.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("piece", [1, 5, 1000])
def test_pieces_add_up_to_the_whole_text(texts, tokenizers_dir, name, piece):
    path = os.path.join(tokenizers_dir, name)
    odd = ["a b", " a  b ", "a ​b c", "ﱞ ﱞ ﱞ x y", "e ́a b", "it 's <|endoftext|> <s> a", "１ ２ ３", "x\n y z "]
    given = [text or "" for text in texts.values() if len(text or "") < 30_000] + odd
    assert TokenCounter(path).count(given, piece=piece, batch=3000).tolist() == whole(path, given)


def test_counts_per_document(docs, texts, tokenizers_dir):
    path = os.path.join(tokenizers_dir, FILES[0])
    told = dict(zip(texts, whole(path, [t or "" for t in texts.values()])))
    rows = token_counts(docs.unionAll(docs.limit(1)), path, limit=100).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        n = told[row["doc_id"]]
        assert (row["n_tokens"], row["over_limit"], row["n_bytes"]) == (n, n > 100, len((texts[row["doc_id"]] or "").encode()))
    assert token_counts(docs.where("false"), path).collect() == []
