"""Token alignment against plain Python; the texts are made up for the test."""

import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strata.llm.byte_pairs import printable_bytes, vocabulary_path
from strata.llm.token_alignment import align, link_scores, shared_cuts

BYTES, PIECES = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")


def _by_hand(texts):
    """Groups and links of each text, found by walking along both token lists."""
    a, b, as_byte = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES), printable_bytes()
    a.encode_special_tokens = True
    out = []
    for text in texts:
        left = [(i, bytes(as_byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        raw = f" {text}".encode()
        groups, links = [], []
        if text and b"".join(t for _, t in left) == raw == b"".join(t for _, t in right):
            spans = [[(i, e - len(t), e) for (i, t), e in zip(side, np.cumsum([len(t) for _, t in side]).tolist())] for side in (left, right)]
            ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
            for start, end in zip([0, *ends], ends):
                groups.append(tuple([i for i, s, e in side if start <= s and e <= end] for side in spans))
            links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        out.append((groups, links))
    return out


@pytest.mark.parametrize("frequent", [3, 500_000])
def test_alignment_equals_a_walk_along_both(spark, frequent):
    draw = random.Random(5)
    texts = [None, "", " ", "the cat", "the cat", "<|endoftext|> </s>", "a▁b", "日本語😀 العربية\x00", "x" * 500, "\n\n  tab\t", "ᲀ͸ ß"]
    texts += ["".join(draw.choices(["straw", "berry ", "un", "lock", "é", "😀", " ", "7", "ing "], k=draw.choice([3, 30]))) for _ in range(60)]
    docs = spark.createDataFrame([(i if i else None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")
    expected = _by_hand(texts)
    found = align(docs, BYTES, PIECES)
    rows = {r["doc_id"] or 0: r["aligned"] for r in found.collect()}
    for i, (groups, links) in enumerate(expected):
        assert [(g["a"], g["b"]) for g in rows[i]["groups"]] == groups
        assert {(x["a"], x["b"]): x["times"] for x in rows[i]["links"]} == Counter(links)
    texts = {r["doc_id"] or 0: r["groups"] for r in align(docs, BYTES, PIECES, written=True).select("doc_id", "aligned.groups").collect()}
    assert texts == {i: ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups) for i, (groups, _) in enumerate(expected)}
    counts = Counter(pair for _, links in expected for pair in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    scores = link_scores(found.select("doc_id", "aligned.links"), frequent=frequent).collect()
    assert {r["doc_id"] or 0: tuple(r)[1:] for r in scores} == {
        i: (len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links)) for i, (_, links) in enumerate(expected)}


def test_cuts_are_the_common_ends():
    draw = np.random.default_rng(1)
    for size in (3, 50, 4000):
        for share in (0.01, 0.3, 0.9):
            ends = np.append(np.flatnonzero(draw.random(size) < 0.6), size)
            other = np.union1d(ends[draw.random(len(ends)) < share], np.append(np.flatnonzero(draw.random(size) < 0.1), size))
            cuts = shared_cuts(ends, other, np.array([len(ends) - 1]))
            assert ends[cuts].tolist() == np.intersect1d(ends, other).tolist()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert link_scores(align(docs, BYTES, PIECES).select("doc_id", "aligned.links")).count() == 0
