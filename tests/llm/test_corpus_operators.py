"""The corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import contamination, language, packing, quality, queries, repeats, reputation, secrets, sharding, simhash, vectors

OWN = ("secrets", "_key", "_words", "_cut", "_slice", "_judged", "_fit", "given")
DOCS = "doc_id long, text string, " + ", ".join(f"{name} string" for name in OWN)


def documents(spark, texts):
    """Rows with null, empty and repeated texts, and columns whose names operators use themselves."""
    return spark.createDataFrame([(n, t, *OWN) for n, t in enumerate(texts)], DOCS)


def invented_words(rng, count):
    return " ".join("".join(rng.choice("abcdeghiklmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(count))


# The credentials below are made up for the test.
SECRET_TEXTS = [
    None, "", "nothing here", 'é𝄞 password = "abc123" token:token:abcdefg', "API_KEY: xyzzyx and apikey='q_-=+/' Secret=abc",
    "AKIA" + "A1" * 10 + " AKIAshort", "deadbeef" * 4 + " " + "ab" * 11, "token=" + "0a" * 20, "token=" + "0a" * 20,
    "passWORD:   hunter2hunter2 " * 50, "pass word secre t toke n",
]


def test_secrets_equal_a_plain_search(spark):
    base = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secrets.find_secrets(documents(spark, SECRET_TEXTS)).collect()}
    for n, text in enumerate(SECRET_TEXTS):
        want = [(kind, *m.span()) for kind, (pattern, group, least) in base.items()
                for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        assert found[n] == sorted(want, key=lambda s: (s[1], list(base).index(s[0])))


def test_trigram_queries():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("ab(cd|ef)?") == []
    assert secrets.trigram_query("x(abc|bcde)y*") == [frozenset({"xab", "abc"}), frozenset({"xbc", "bcd", "cde"})]


def test_redaction_leaves_no_secret(spark):
    clean = secrets.redact_secrets(documents(spark, SECRET_TEXTS)).orderBy("doc_id").collect()
    assert clean[0]["text"] is None and clean[2]["text"] == SECRET_TEXTS[2]
    assert clean[7]["text"] == "[secret]"


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(5)
    long = invented_words(rng, 300).split()
    texts = [None, "", "one", "ONE", "two words", *[invented_words(rng, 40) for _ in range(30)]]
    for _ in range(60):
        changed = list(long)
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(300)] = "x"
        texts.append(" ".join(changed))
    rows = simhash.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    prints = []
    for text in texts:
        words = (text or "").lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    assert [r["fingerprint"] % 2**64 for r in rows] == prints
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [r["component_id"] for r in rows] == label


def test_masks_cover_every_three_bits():
    for masks, free in [(simhash.MASKS, range(64)), *[(m, [b for b in range(64) if not simhash.MASKS[n] >> b & 1])
                                                     for n, m in enumerate(simhash.FINER_MASKS)]]:
        hidden = [{b for b in free if not mask >> b & 1} for mask in masks]
        assert all(any({a, b, c} <= h for h in hidden) for a in free for b in free if b > a for c in free if c > b)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 3)
    values = [0] + [1 << a | 1 << b for a in range(9) for b in range(a)] + [(1 << 60) - 1]
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    joined = simhash.connected_components(simhash.close_fingerprints(frame)).collect()
    assert {r["node"] for r in joined} == set(values[:-1]) and {r["root"] for r in joined} == {0}


def test_packing_fits_and_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = [None, "", "Élan, vital... it's 'fine'\tnow", "ΑΣ ΑΣ, <|endoftext|> ...,!?", *[invented_words(rng, rng.randint(1, 60)) for _ in range(60)]]
    pieces = packing.token_pieces(documents(spark, texts), path, capacity=50).cache()
    ids = {}
    for r in pieces.orderBy("doc_id", "piece").collect():
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    tokenizer = Tokenizer.from_file(path)
    assert ids == {n: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for n, t in enumerate(texts)}
    packed = packing.pack(pieces.select("doc_id", "piece", (F.octet_length("ids") / 4).cast("long").alias("length")), 50).toPandas()
    ordered = packed.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id")["length"].cumsum()
    assert (ends - ordered["length"] == ordered["offset"]).all() and ends.max() <= 50
    assert packed["sequence_id"].nunique() <= 1.1 * packed["length"].sum() / 50 + 1


def test_packed_sequences_hold_every_token(spark, tmp_path):
    from tokenizers import Tokenizer

    rng = random.Random(7)
    docs = documents(spark, [None, "", *[invented_words(rng, n) for n in (5, 5, 300, 900, 2500)]])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect()
    sequences = {}
    for r in packed:
        sequence = sequences.setdefault(r["sequence_id"], [])
        assert r["offset"] == len(sequence)
        sequence.extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert max(map(len, sequences.values())) <= packing.CAPACITY
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    for doc_id, text in docs.select("doc_id", "text").collect():
        places = sorted((r["start"], r["sequence_id"], r["offset"], r["length"]) for r in packed if r["doc_id"] == doc_id)
        ids = [i for _, n, at, length in places for i in sequences[n][at:at + length]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
    digest = queries.packed_documents(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in digest} == {
        (r["doc_id"], r["piece"], r["start"], r["length"], zlib.crc32(r["ids"]), r["sequence_id"], r["offset"]) for r in packed}


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_places_each_piece_once(seed):
    rng = random.Random(seed)
    counts = {n: rng.randint(1, 50) for n in rng.sample(range(1, 101), rng.randint(1, 60))}
    filled, placed = Counter(), Counter()
    for length, first, last, each, sequence, offset in packing.packing_plan(counts, 100):
        assert first == placed[length]
        placed[length] += last - first + 1
        for n in range(last - first + 1):
            assert filled[sequence + n // each] == offset + n % each * length
            filled[sequence + n // each] += length
    assert placed == counts and max(filled.values()) <= 100


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    rows = spark.range(3000).select(F.when(F.col("id") > 5, F.col("id")).alias("doc_id"), F.lit(1).alias("slot"))
    dealt = sharding.shard_records(rows, "doc_id", [1, 1, 2]).withColumn("grown", sharding.rendezvous_shard(F.col("doc_id"), [1, 1, 2, 1])).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in dealt.groupby("shard")["slot"])
    assert set(dealt["grown"][dealt["grown"] != dealt["shard"]]) == {3}
    assert 0.45 < (dealt["shard"] == 2).mean() < 0.55


def test_contamination_equals_a_plain_search(spark):
    rng = random.Random(3)
    items = [invented_words(rng, 30), "Über ΑΣ'Β. " + invented_words(rng, 12), "Rare Three Words", "", None, "a a a a a a a a a a a a"]
    texts = [None, "", "x " * 30, "the rare, three WORDS rare three", "a " * 25, items[1].upper().replace("ÜBER", "Über")]
    for _ in range(25):
        cut, at = items[rng.randrange(2)].split(), rng.randrange(15)
        texts.append(invented_words(rng, 20) + " " + "; ".join(cut[at:at + rng.randint(5, 20)]).upper().replace("ÜBER", "Über") + ". " + invented_words(rng, 9))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_contamination(documents(spark, texts), benchmark).orderBy("doc_id").collect()

    def split(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)

    for row, text in zip(found, texts, strict=True):
        words, hit, ids = split(text), set(), set()
        for n, item in enumerate(map(split, items)):
            size = min(10, len(item))
            windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else ()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids.add(n)
        assert (row["n_words"], set(row["hit_words"]), set(row["items"])) == (len(words), hit, ids)


def test_near_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    x = [(centres[n % 40] + rng.normal(size=32) * rng.choice([0.1, 0.4, 2])).tolist() for n in range(600)]
    x += [x[0], [2 * v for v in x[0]], None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    frame = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    found = vectors.near_vectors(frame).orderBy("vec_id").toPandas()
    unit = np.array(x[:602]) / np.linalg.norm(x[:602], axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (found["n_links"][:602] <= near).all() and found["n_links"].sum() >= 0.97 * near.sum() > 0
    assert (found["n_links"][602:] == 0).all() and (found["component_id"][602:] == found["vec_id"][602:]).all()
    assert found["component_id"][600] == found["component_id"][601] == found["component_id"][0]


def test_language_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", F.lit("x").alias("score"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train_language_model(docs.where(~held_out))
    judged = language.identify_language(docs.where(held_out), model)
    assert judged.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.identify_language(documents(spark, [None, "", "123 !?"]), model)
    assert {r["lang_pred"] for r in odd.collect()} == {"und"}


def test_quality_against_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    shares = dict(quality.score_quality(docs).select("doc_id", "kept").join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert shares[1] > 0.98 and shares[0] < 0.25


def test_repetition_is_found_anywhere_in_a_text(spark):
    rng = random.Random(6)
    normal = invented_words(rng, 700)
    texts = [normal, normal + " again and" * 300, "again and " * 300 + normal, " ".join([normal, "again " * 420, normal]), "again " * 30, "again", "", None]
    votes = documents(spark, texts).select("doc_id", quality.heuristic_votes(F.col("text"))["repetition"].alias("vote")).orderBy("doc_id").collect()
    assert [r["vote"] for r in votes] == [quality.GOOD, *[quality.BAD] * 4, *[quality.ABSTAIN] * 3]


def test_only_the_smallest_keys_of_a_class_are_ranked(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("key"), (F.col("id") % 100 > 0).alias("is_good")).cache()
    drawn = quality.smallest_keys(rows, "is_good", 100).toPandas()
    for is_good, most in ((True, 600), (False, 200)):
        keys = sorted(r["key"] for r in rows.where(F.col("is_good") == is_good).collect())
        got = sorted(drawn["key"][drawn["is_good"] == is_good])
        assert 100 <= len(got) <= most and got == keys[:len(got)]


def test_vote_model_finds_the_heuristics_that_are_right():
    rng = np.random.default_rng(0)
    truth = rng.random(5000) < 0.7
    votes = np.stack([np.where(rng.random(5000) < right, truth, ~truth) * 2 - 1 for right in (0.95, 0.9, 0.85, 0.55)], axis=1)
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    model = quality.fit_votes(rows, counts.astype(float))
    assert ((model.good(votes) > 0.5) == truth).mean() > 0.93
    assert model.chance[1, 0, 2] > 0.9 > 0.65 > model.chance[1, 3, 2]


def test_vote_model_believes_the_only_heuristic_that_knows_a_fault():
    rng = np.random.default_rng(1)
    fault = rng.choice(5, 20_000, p=[0.85, 0.05, 0.04, 0.03, 0.03])
    seen = (fault[:, None] == np.arange(1, 5)) & (rng.random((20_000, 4)) < 0.95)
    votes = np.where(seen | (rng.random((20_000, 4)) < 0.002), quality.BAD, quality.GOOD)
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    good = quality.fit_votes(rows, counts.astype(float)).good(votes) > 0.5
    assert good[fault == 0].mean() > 0.98 and good[fault > 0].mean() < 0.1


def test_vote_model_without_bad_votes():
    model = quality.fit_votes(np.array([[1, 0], [1, 1]]), np.array([3.0, 5.0]))
    assert (model.good(np.array([[1, 0], [0, 0]])) == 1).all()


@pytest.mark.parametrize("crowded", [8192, 2])
def test_repeats_equal_a_plain_search(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = random.Random(4)
    shared = [invented_words(rng, 25) for _ in range(4)]
    texts = [None, "", "é" * 200, "ab" * 100, *[" ".join(rng.choice([invented_words(rng, 12), *shared]) for _ in range(4)) for _ in range(30)]]
    texts += texts[-2:]
    data, size = [(t or "").encode() for t in texts], 60
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    for row, d in zip(repeats.remove_repeats(documents(spark, texts), size).orderBy("doc_id").collect(), data, strict=True):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                gone[i:i + size] = True
        assert bytes(row["kept"]) == np.frombuffer(d, "u1")[~gone].tobytes()
        assert sum(s["end"] - s["start"] for s in row["removed"]) == gone.sum()


def test_a_phrase_repeated_throughout_gives_few_rows(spark):
    rng = random.Random(6)
    # The texts are made up for the test.
    texts = [f"{invented_words(rng, 9)} {'so it is ' * n} {invented_words(rng, 9)}" for n in (300, 500, 5, 400)] + ["ab" * 300, "no end " * 30]
    data, size = [t.encode() for t in texts], 60
    keyed = documents(spark, texts).select(F.col("doc_id").alias("key"), "text")
    assert repeats._occurrences(keyed, size).count() < 150
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    places = {(r["key"], i) for r in repeats.repeated_passages(keyed, size).collect() for i in range(r["first"], r["last"] + 1)}
    assert places == {(key, i) for key, d in enumerate(data) for i in range(len(d) - size + 1) if seen[d[i:i + size]] > 1}


def test_url_rules_and_reputation(spark):
    urls = [None, "no scheme", "HTTP://A.Example.ORG/es/1?x", "http://example.org/en/12#y", "http://x.org?q=/", "http://notorg/es/",
            *["http://bad.net/spam/"] * 30, "http://bad.net/new", "http://fine.net/new", *["http://fine.net/ok/"] * 30]
    rules = (*reputation.RULES, reputation.UrlRule("net", "/spam/", "block"), reputation.UrlRule("net", "/ok/", "allow"))
    rows = reputation.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in rows]
    assert got[0][:3] == got[1][:3] == ("", "", None)
    assert got[2] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[3] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[4][:3] == ("x.org", "", None) and got[5][2] is None
    assert got[36] == ("bad.net", "/new", None, "block") and got[37] == ("fine.net", "/new", None, "allow")


def test_sites_under_a_shared_suffix_have_their_own_reputation(spark):
    pages = [*[("a.bad.co.uk", True)] * 40, *[("a.fine.co.uk", False)] * 40, ("new.bad.co.uk", None), ("new.fine.co.uk", None), ("co.uk", None), ("uk", None)]
    share = {r["host"]: r["bad_share"] for r in reputation.host_reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()}
    assert len(share) == 6 and share["new.bad.co.uk"] > 0.8 and share["new.fine.co.uk"] < 0.2


def test_columns_of_any_name_come_back_unchanged(spark):
    docs = documents(spark, ["token=abcdefgh and more words here", "short", None]).withColumns({"url": F.lit("http://a.org/b"), "length": F.lit(5).cast("long"), "piece": F.lit(0)})
    benchmark = spark.createDataFrame([("one", "more words here"), ("two", "none of these")], "item_id string, text string")
    results = {
        "find": secrets.find_secrets(docs), "redact": secrets.redact_secrets(docs), "clean": contamination.find_contamination(docs, benchmark),
        "cut": repeats.remove_repeats(docs), "shards": sharding.shard_records(docs, "_key", [1, 1]), "pack": packing.pack(docs),
        "language": identify_all(docs), "urls": reputation.filter_urls(docs), "near": simhash.drop_near_duplicates(docs)}
    for name, result in results.items():
        kept = [c for c in docs.columns if c.startswith(("_", "given")) or c == "secrets" and name != "find"]
        assert result.select(*kept).distinct().collect() == [tuple(kept)], name
    assert [r["items"] for r in results["clean"].orderBy("doc_id").collect()] == [["one"], [], []]


def identify_all(docs):
    return language.identify_language(docs, language.train_language_model(docs.withColumn("lang", F.lit("en"))))


def test_vectors_in_few_dimensions_and_of_other_lengths(spark):
    rng = np.random.default_rng(5)
    x = np.zeros((3000, 64))
    x[:, :4] = rng.normal(size=(3000, 4))
    rows = [*x.tolist(), [1.0, 2.0], [1.0, 2.0], [1.0, 2.1], [3.0], [2.0, -1.0]]
    found = vectors.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).orderBy("vec_id").toPandas()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (found["n_links"][:3000] <= near).all() and found["n_links"][:3000].sum() >= 0.95 * near.sum()
    assert found["n_links"][3000:].tolist() == [2, 2, 2, 0, 0] and found["component_id"][3002] == 3000


def test_near_vectors_meet_in_few_lists():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(13000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    step = draw.normal(size=(1000, 64)) / 8
    near = 0.9 * x[:1000] + 0.436 * (step - (step * x[:1000]).sum(axis=1)[:, None] * x[:1000])
    near /= np.linalg.norm(near, axis=1)[:, None]
    for number, most in ((32, 4), (256, 8)):
        lists = vectors.Lists(x[1000:], number, 0.9, 0.97)
        old, new = lists.entered(x[:1000]), lists.entered(near)
        assert old.sum(axis=1).mean() < most and (old & new).any(axis=1).mean() > 0.95


def test_links_of_vectors_in_lists_dealt_to_many_tasks(spark, monkeypatch):
    draw = np.random.default_rng(4)
    x = np.repeat(draw.normal(size=(3, 16)), 400, axis=0) + draw.normal(size=(1200, 16)) * 0.05
    monkeypatch.setattr(vectors, "LIST_CHUNK", 150)
    frame = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = vectors.near_vectors(frame).orderBy("vec_id").toPandas()
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert (found["n_links"] <= near).all() and found["n_links"].sum() >= 0.97 * near.sum()
    assert set(found["component_id"]) == {0, 400, 800}


def test_registered_repeat_digest(spark, tmp_path):
    rng = random.Random(9)
    shared = invented_words(rng, 120)
    texts = [None, "", "é" * 500, *[f"{invented_words(rng, 20)} {shared} {invented_words(rng, 20)}" for _ in range(5)], invented_words(rng, 9)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    for row, d in zip(queries.documents_without_repeats(spark, str(tmp_path)).orderBy("doc_id").collect(), data, strict=True):
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if seen[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        assert tuple(row)[1:] == (len(d), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace"))


def test_empty_tables(spark):
    docs = documents(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pieces = spark.createDataFrame([], "doc_id long, piece int, length long")
    for result in (secrets.find_secrets(docs), simhash.drop_near_duplicates(docs), packing.pack(pieces),
                   sharding.shard_records(docs, "doc_id", [1, 1]), contamination.find_contamination(docs, benchmark),
                   vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                   language.identify_language(docs, language.train_language_model(docs.withColumn("lang", F.lit("en")))),
                   quality.score_quality(docs), repeats.remove_repeats(docs),
                   reputation.filter_urls(spark.createDataFrame([], "page_id long, url string"))):
        assert result.count() == 0
