"""Source mixing: targets and quotas by their definitions, and whole documents' shares by counting words."""

from __future__ import annotations

import random
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import mixing, queries


def test_targets_stop_at_three_times_the_source():
    assert mixing.source_targets({"a": 10, "b": 100, None: 90}, {"a": 5, "b": 2, None: 1}) == {
        "a": 30, "b": Fraction(340, 3), None: Fraction(170, 3)}
    assert mixing.source_targets({"a": 0, "b": 5}, {"a": 5, "b": 2}) == {"a": 0, "b": 5}
    assert mixing.source_targets({}, {}) == {}


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 50), st.integers(0, 40)), min_size=1, max_size=6), st.integers(0, 60))
def test_blocks_go_to_the_highest_quotients(sources, blocks):
    targets, most = [Fraction(t) for t, _ in sources], [m for _, m in sources]
    want = [0] * len(sources)
    for _ in range(blocks if any(targets) else 0):
        room = [n for n in range(len(want)) if want[n] < most[n] and targets[n]]
        if room:
            want[max(room, key=lambda n: (targets[n] / (2 * want[n] + 1), -n))] += 1
    assert mixing.apportion(targets, blocks, most) == want


def rows(rng):
    texts = [None, "", " \t", "one\x0bword", "a b c", "a b c", "x " * 3000]
    texts += [" ".join("w" * rng.randint(1, 5) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    return [(n if n % 50 else None, rng.choice(["b", "b", "b", "a", "", "ü", None]), t, "x") for n, t in enumerate(texts)]


def test_mix_takes_what_the_targets_say(spark, tmp_path):
    made = rows(random.Random(3)) + [(7, "tiny", "just five words are here", "x")]
    spark.createDataFrame(made, "doc_id long, source string, text string, parts string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.mixed_sources(spark, str(tmp_path)).collect()
    assert sorted(r["size"] for r in found) == sorted(len((t or "").split()) for _, _, t, _ in made)
    total, sources = sum(r["size"] for r in found), {}
    for r in found:
        assert 0 <= r["taken"] <= 3 * r["size"]
        source = sources.setdefault((r["source_size"], r["target"]), [0, 0])
        source[0] += r["size"]
        source[1] += r["taken"]
    assert len(sources) == 6 and abs(sum(t for _, t in sources) - total) < 1e-6
    for (size, target), (summed, taken) in sources.items():
        assert summed == size and abs(taken - target) <= 1 and target <= 3 * size
    assert sorted(found, key=str) == sorted(queries.mixed_sources(spark, str(tmp_path)).collect(), key=str)


def test_shards_have_equal_shares_and_parts_lie_in_the_text(spark):
    docs = spark.createDataFrame(rows(random.Random(4)), "doc_id long, source string, text string, parts string")
    found = mixing.mix_sources(docs, lambda sources: [1] * len(sources), shards=4, block=10).collect()
    shards, again = [0] * 4, 0
    for r in found:
        words = [w for p in r["parts"] for w in range(p["start"], p["end"])]
        assert all(0 <= w < r["size"] for w in words)
        again = max(again, max(map(words.count, set(words)), default=0) if r["size"] < 100 else 0)
        for p in r["parts"]:
            shards[p["shard"]] += p["end"] - p["start"]
    assert max(shards) - min(shards) <= 10 and 1 < again <= 3


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.mix_sources(docs, queries.repeating_weights).count() == 0
    empty = spark.createDataFrame([(1, "a", None)], docs.schema)
    assert mixing.mix_sources(empty, queries.repeating_weights).first()["parts"] == []
