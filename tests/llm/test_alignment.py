"""Aligned tokenizers against the tokenizers' own output and a search for all shared ends."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from shelfwise.llm import alignment, queries
from shelfwise.llm.storage import saved

# Made up for the test: white space of all kinds, other scripts, special tokens as text, long words.
TEXTS = [
    None, "", "one", " one", "two words", "two words", "a\r\nb;\r\n\t c  \n\n d\x1c!\x1c! e\x85f　g  ", "don't <s> </s> <|endoftext|> <unk>\x00",
    "a▁b", "ｆｕｌｌ ﬁ é é", "привет мир, 你好世界 ไทย 🙂🙃 नमस्ते", "x" * 3000 + " " + "0123456789" * 300, "\t\t", "   ",
    "the same pair, the same pair; the Same pair. " * 200,
]


def expected(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    signs = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in signs} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in signs)}
    rows, links = [], []
    for text in texts:
        data, a, b = (" " + (text or "")).encode(), [], []
        if text:
            a = [(n, bytes(byte[c] for c in a_model.id_to_token(n))) for n in a_model.encode(" " + text, add_special_tokens=False).ids]
            b = [(n, bytes([int(p[3:5], 16)]) if b_model.is_byte(n) else p.replace("▁", " ").encode())
                 for n, p in ((n, b_model.id_to_piece(n)) for n in b_model.encode(text))]
        if b"".join(x for _, x in a) != data or b"".join(x for _, x in b) != data:
            a = b = []

        def ends(tokens):
            return [sum(len(x) for _, x in tokens[:n + 1]) for n in range(len(tokens))]

        groups, both = defaultdict(lambda: ([], [])), sorted(set(ends(a)) & set(ends(b)))
        for side, tokens in enumerate((a, b)):
            for (n, _), end in zip(tokens, ends(tokens), strict=True):
                groups[next(e for e in both if e >= end)][side].append(n)
        listed = ";".join("|".join(",".join(map(str, side)) for side in groups[e]) for e in both)
        links.append(Counter((m, n) for x, y in groups.values() for m in x for n in y))
        rows.append((len(a), len(b), len(both), hashlib.sha256(listed.encode()).hexdigest() if a else ""))
    docs = Counter(pair for found in links for pair in found)
    best = defaultdict(int)
    for (m, _), n in docs.items():
        best[m] = max(best[m], n)
    return [(*row[:3], sum(found.values()), sum(n for p, n in found.items() if docs[p] == best[p[0]]),
             sum(n * docs[p] for p, n in found.items()), row[3]) for row, found in zip(rows, links, strict=True)]


def test_alignment_equals_all_shared_ends(spark, tmp_path):
    rows = [(n, text, "x") for n, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, pairs string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.aligned_tokenizers(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(TEXTS)
    assert found[8]["n_a"] == 0 < found[7]["n_a"]


def test_rare_pairs_are_joined(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string")
    aligned = saved(alignment.align_tokens(docs, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model").drop("groups"), "aligned")
    assert sorted(alignment.score_links(aligned, frequent=5).collect()) == sorted(alignment.score_links(aligned).collect())


def test_shared_cuts():
    assert alignment.shared_cuts([1, 2, 3, 6, 9], [2, 4, 6, 8, 9]) == [(0, 2, 0, 1), (2, 4, 1, 3), (4, 5, 3, 5)]
    assert alignment.shared_cuts([5], [1, 2, 5]) == [(0, 1, 0, 3)]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.aligned_tokenizers(spark, str(tmp_path)).count() == 0
