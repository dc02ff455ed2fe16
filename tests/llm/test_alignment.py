"""Token groups against a plain version that encodes whole texts, with ranges of every size."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaystream.llm import alignment, byte_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def plain_groups(text, first, second):
    """The groups of one text: lists of both tokenizers' ids between common ends."""
    ends, tokens = [], []
    letters = byte_tokens._byte_letters()
    data = (" " + text).encode()
    a = [(k, bytes(letters[c] for c in first.id_to_token(k))) for k in
         first.encode(" " + text, add_special_tokens=False).ids]
    b = [(k, bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k)
          else second.id_to_piece(k).replace("▁", " ").encode()) for k in second.encode(text)]
    for side in (a, b):
        if not text or b"".join(p for _, p in side) != data:
            return []
        ends.append(np.cumsum([len(p) for _, p in side]).tolist())
        tokens.append([k for k, _ in side])
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        p, q = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append((tokens[0][i:p], tokens[1][j:q]))
        i, j = p, q
    return groups


def test_summary_equals_plain_alignment_whole_or_in_ranges(spark):
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    prose = ("Unbelievably, the cranes' 12345 spreaders don't re-calibrate… naïve café 漢字漢字 "
             "HTTPServerError == 0x1F;\n\n\tif (x<=y) { return;}   ") * 3
    texts = [None, "", " ", "a", "▁a", "<s> </s> <|endoftext|> <0x0A>", "x\0y", "ﬁ Ａ \U0001f6a2", "  two  spaces  ",
             prose, prose, "漢" * 700, " " * 900 + "end", prose[::-1]]
    docs = spark.createDataFrame([(k, t, -1) for k, t in enumerate(texts)] + [(None, "a b", -1)],
                                 "doc_id long, text string, n_a int")
    want, corpus = {}, Counter()
    for k, t in [*enumerate(texts), (None, "a b")]:
        want[k] = plain_groups(t or "", first, second)
        corpus.update((a[-1], b[-1]) for a, b in want[k])
    best = {}
    for (_, b), n in corpus.items():
        best[b] = max(best.get(b, 0), n)
    for size in (alignment.RANGE, 50):
        got = {r.doc_id: r for r in alignment.alignment_summary(docs, *FILES, size=size).collect()}
        assert got.keys() == want.keys()
        for k, groups in want.items():
            text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
            links = [(a[-1], b[-1]) for a, b in groups]
            assert tuple(got[k]) == (
                k, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                hashlib.sha256(text.encode()).hexdigest() if groups else "",
                sum(corpus[x] == best[x[1]] for x in links), sum(corpus[x] for x in links)), (size, k, texts[k or 0])
    assert alignment.alignment_summary(docs.limit(0), *FILES).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 4), min_size=1, max_size=30), st.randoms(use_true_random=False), st.integers(1, 9))
def test_fragments_compose_in_any_order(sizes, rng, cuts):
    """Any cuts of the bytes, composed in any nesting, give the alignment of the whole."""
    length = sum(sizes)
    a_ends = np.cumsum(sizes)
    b_ends = np.array(sorted({*rng.sample(range(1, length + 1), rng.randint(1, length)), length}))
    a, b = (np.array([rng.randrange(99) for _ in e], np.int32) for e in (a_ends, b_ends))
    edges = sorted({0, length, *(rng.randrange(length) for _ in range(cuts))})
    parts = []
    for low, high in zip(edges, edges[1:]):
        p, q = ((e > low) & (e <= high) for e in (a_ends, b_ends))
        parts.append(alignment.fragment(a[p], a_ends[p], b[q], b_ends[q], 100))
    while len(parts) > 1:
        k = rng.randrange(len(parts) - 1)
        parts[k:k + 2] = [alignment.compose(parts[k:k + 2], 100)]
    want = alignment.whole(alignment.fragment(a, a_ends, b, b_ends, 100), 100)
    got = alignment.whole(parts[0], 100)
    assert got[:3] == want[:3] and got[3].tolist() == want[3].tolist()
    assert got[2].count(b";") + 1 == len(got[3]) == len({*a_ends} & {*b_ends})
