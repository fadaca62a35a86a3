"""Token alignment against a plain walk over both libraries' tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from countyrisk.llm import byte_bpe, token_alignment
from countyrisk.llm.word_tokens import _byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    "The quick brown fox doesn't jump over 12345 dogs.", "the quick brown fox", "the quick brown fox", " two  blanks \n\n and\tmore ",
    "Übergrößenträger, été 日本語テキスト 😀😀", "<|endoftext|><s>x</s>", "a\x00b", "=" * 3000, "▁not spelled out", "", None, "word " * 4000,
]


def _walk(texts: list[str | None]) -> list[tuple]:
    a_model = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    alphabet = _byte_alphabet()
    as_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    found, documents = [], Counter()
    for text in texts:
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        spelled_a, spelled_b = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a], [as_bytes(i) for i in b]
        if not text or b"".join(spelled_b) != b" " + text.encode():
            found.append(None)
            continue
        groups, own, at = [], ([], []), [0, 0]
        a_left, b_left = list(zip(a, spelled_a)), list(zip(b, spelled_b))
        while a_left or b_left:
            side = 0 if at[0] <= at[1] and a_left else 1
            i, token = (a_left, b_left)[side].pop(0)
            own[side].append(i)
            at[side] += len(token)
            if at[0] == at[1]:
                groups.append(own)
                own = ([], [])
        links = Counter((i, j) for x, y in groups for i in x for j in y)
        documents.update(links.keys())
        found.append((len(a), len(b), groups, links))
    highest = {}
    for (i, _), n in documents.items():
        highest[i] = max(n, highest.get(i, 0))
    rows = []
    for k, one in enumerate(found):
        if one is None:
            rows.append((k, 0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = one
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        best = sum(n for p, n in links.items() if documents[p] == highest[p[0]])
        total = sum(n * documents[p] for p, n in links.items())
        rows.append((k, n_a, n_b, len(groups), sum(links.values()), best, total, hashlib.sha256(text.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("most_common", [1 << 19, 5])
def test_alignment_equals_a_walk_over_the_tokens(spark, monkeypatch, most_common):
    monkeypatch.setattr(token_alignment, "MOST_COMMON_PAIRS", most_common)
    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    model = token_alignment.read_model(f"{FOLDER}/piece_bpe_32k.model")
    documents = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, row int, pair string")
    found, pairs = token_alignment.align_tokens(documents, ranks, model)
    assert sorted(map(tuple, found.collect())) == _walk(TEXTS)
    assert pairs.where("best").select("a").distinct().count() == pairs.select("a").distinct().count()
    found, pairs = token_alignment.align_tokens(documents.limit(0), ranks, model)
    assert found.count() == pairs.count() == 0
