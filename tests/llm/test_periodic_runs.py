"""Runs of repeated words against a search at every distance."""

import hashlib
import random
from fractions import Fraction

from lakecurate.llm import periodic_runs as runs


def plain_runs(words):
    found, n = [], len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start >= 3 * period:
                found.append((start, end - start + period, period))
            start = end + 1
    smallest = {(s, n): p for s, n, p in reversed(found)}
    return sorted((s, n, p) for (s, n), p in smallest.items() if n >= 6)


def made_up(rng):
    """Words with planted repeats: few or many different words, periods of all sizes, repeats inside repeats."""
    words = [rng.choice("abcdefghij"[: rng.randint(1, 10)]) for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice("abxyz" + "klmnopq" * rng.randint(0, 1)) for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 16, 17, 31, 40]))]
        if rng.random() < 0.3:
            part = part[:3] * 6 + part
        whole = part * rng.randint(2, 7)
        words += whole[rng.randint(0, len(part)) :] + words[: rng.randint(0, 9)]
    return words


def test_runs_equal_a_search_at_every_distance():
    rng = random.Random(8)
    texts = [made_up(rng) for _ in range(500)] + [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 700, list("ab") * 300 + ["a"]]
    found = runs.runs_of([[w.encode() for w in words] for words in texts])
    for words, got in zip(texts, found):
        assert [tuple(r) for r in got.tolist()] == plain_runs(words), " ".join(words)


def test_synchronising_set_is_consistent_and_dense():
    rng = random.Random(2)
    text = [rng.choice("ab") for _ in range(300)]
    words = [*text, *text]
    names = runs.np.array([hash(tuple(words[i : i + 8])) & (1 << 62) - 1 for i in range(len(words) - 7)], runs.np.uint64)
    places = set(runs.synchronising_set(names, 8, runs.np.zeros(len(names), bool)).tolist())
    assert all((i in places) == (i + 300 in places) for i in range(280))
    assert all(places & set(range(i, i + 8)) for i in range(570))
    assert len(places) < 250


def test_documents_and_their_digests(spark, docs, texts):
    loop = " ".join(f"w{i % 9}" for i in range(50))
    more = spark.createDataFrame([(-1, loop + " end"), (-2, "a a a a a a b b b b b b b"), (None, None)], "doc_id long, text string")
    every = {**texts, -1: loop + " end", -2: "a a a a a a b b b b b b b", None: None}
    found = runs.periodic_runs(docs.select("doc_id", "text").unionAll(more))
    rows = {r["doc_id"]: r for r in runs.run_digests(found).collect()}
    kept = {r["doc_id"]: r["text"] for r in found.collect()}
    assert rows.keys() == every.keys()
    for i, text in every.items():
        words = [w.decode() for w in (text or "").encode().split()]
        told = plain_runs(words) if len(words) < 5000 else [(0, len(words), 1)] if len(set(words)) == 1 else []
        repeated = {at for s, n, p in told for at in range(s + p, s + n)}
        assert kept[i] == " ".join(w for at, w in enumerate(words) if at not in repeated)
        assert rows[i]["collapsed_sha256"] == hashlib.sha256(kept[i].encode()).hexdigest()
        assert rows[i]["runs_sha256"] == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in told).encode()).hexdigest()
        assert rows[i]["n_runs"] == len(told)
        best = min(told, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (rows[i]["start"], rows[i]["length"], rows[i]["period"]) == best
        assert rows[i]["exponent_milli"] == (1000 * best[1] // best[2] if told else None)
    assert runs.run_digests(runs.periodic_runs(docs.where("false"))).collect() == []
