"""All stages of the corpus pipeline over a small folder of made-up documents."""

import random

import pytest

import corpus_pipeline
from lakecurate.llm import simhash
from made_up_texts import paragraph

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, entities string, n_lines string, fingerprint string"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The documents and what each stage made of them, by name."""
    rng = random.Random(6)
    texts = {i: "\n".join(paragraph(rng, 4) for _ in range(4)) for i in range(1, 31)}
    footer = "This made-up line stands at the end of very many documents here"
    texts |= {i: texts[i] + "\n" + footer for i in range(1, 9)}
    texts |= {40: texts[20], 41: texts[20], 42: texts[21].replace(" ", "  "), 43: "too short", 44: None}
    texts[25] += "\nWrite to Mrs Ana Silva, ana.silva@mail.example, password=hunter22x"
    rows = [(i, t, "xx", "s", len(t or ""), f"e{i}", "n", "f") for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    found["documents"] = docs
    for name, stage in corpus_pipeline.STAGES:
        docs = found[name] = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
    return folder, footer, found


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_every_stage_takes_effect_and_keeps_all_columns(stages):
    _, footer, found = stages
    first, good, lines, single, private = (by_id(found[name]) for name in list(found)[:-1])
    assert good.keys() == first.keys() - {43, 44}
    assert [i for i, r in lines.items() if footer in r["text"]] == [8] and lines.keys() == good.keys()
    assert single.keys() == lines.keys() - {40, 41, 42}
    assert private.keys() == single.keys()
    assert {i for i in private if private[i]["text"] != single[i]["text"]} == {25}
    assert not any(word in private[25]["text"] for word in ("Silva", "ana.silva", "hunter"))
    for name in list(found)[1:-1]:
        assert found[name].columns == found["documents"].columns
        for i, row in by_id(found[name]).items():
            assert (row["entities"], row["n_lines"], row["fingerprint"], row["n_chars"]) == (f"e{i}", "n", "f", len(row["text"]))


def test_the_packed_sequences_hold_every_kept_document(spark, stages):
    folder, _, found = stages
    pieces = found["packing"].collect()
    totals = {p["doc_id"]: p["doc_tokens"] for p in pieces}
    assert totals.keys() == by_id(found["private data"]).keys()
    assert all(sum(p["length"] for p in pieces if p["doc_id"] == i) == n for i, n in totals.items())
    whole = corpus_pipeline.run(spark, folder)
    assert whole.columns == found["packing"].columns and {r["doc_id"] for r in whole.collect()} == totals.keys()


def test_rows_that_share_an_id(spark):
    rng = random.Random(9)
    a, b, c = (paragraph(rng, 8) for _ in range(3))
    rows = [(1, a), (2, b), (2, b), (3, a), (3, c), (4, c + " "), (None, a), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(((r["doc_id"] or 0, r["text"]) for r in simhash.one_of_each(docs).collect()))
    assert kept == sorted([(0, a), (0, a), (1, a), (2, b), (3, c)])
