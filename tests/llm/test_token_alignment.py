import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from saleslake.llm import queries
from saleslake.llm.token_alignment import ByteLevelTokens, align_tokens, byte_alphabet, lockstep, token_pair_scores
from tests.llm.corpora import documents, odd_texts, sentence

BYTE_FILE = queries.tokenizer_file(queries.BYTE_TOKENIZER)
PIECE_FILE = queries.tokenizer_file(queries.PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def sides():
    """Plain encoders of the two vocabularies: (ids, bytes of each token) of a text."""
    bytewise, alphabet = Tokenizer.from_file(BYTE_FILE), byte_alphabet()
    bytewise.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)

    def first(text):
        ids = bytewise.encode(f" {text}", add_special_tokens=False).ids
        return ids, [bytes(alphabet[c] for c in bytewise.id_to_token(i)) for i in ids]

    def second(text):
        ids = pieces.encode(text)
        names = map(pieces.id_to_piece, ids)
        return ids, [bytes([int(n[3:5], 16)]) if n.startswith("<0x") else n.replace("▁", " ").encode() for n in names]
    return first, second


def plain_alignment(text, sides):
    """Links by comparing all byte ranges, groups by shared ends."""
    coded = [side(text) for side in sides] if text else []
    if not text or any(b"".join(parts) != f" {text}".encode() for _, parts in coded):
        return [], [], [], ""
    (a, a_parts), (b, b_parts) = coded
    spans = []
    for parts in (a_parts, b_parts):
        ends = np.cumsum([len(p) for p in parts]).tolist()
        spans.append(list(zip([0, *ends], ends)))
    links = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
    shared = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    groups, start = [], 0
    for end in shared:
        own = [",".join(str(i) for i, (s, e) in zip(ids, side) if start <= s and e <= end)
               for ids, side in ((a, spans[0]), (b, spans[1]))]
        groups.append("|".join(own))
        start = end
    return a, b, [(a[i], b[j]) for i, j in links], ";".join(groups)


TEXTS = ["it's  two\tspaces\n\n and <|endoftext|> </s> <unk>", "a▁b", "\U0001f600 café 漢字 ёё", " lead", "trail ", "\x00\x01",
         "x" * 700, sentence(9, 300), "word " * 50]


def check(spark, texts, sides):
    wanted = [plain_alignment(t, sides) for t in texts]
    total = Counter(link for *_, links, _ in wanted for link in links)
    most = {}
    for (_, b), n in total.items():
        most[b] = max(n, most.get(b, 0))
    rows = token_pair_scores(align_tokens(documents(spark, texts), BYTE_FILE, PIECE_FILE)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        a, b, links, groups = wanted[row.id]
        assert row.groups == groups
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(total[link] == most[link[1]] for link in links)
        assert row.count_sum == sum(total[link] for link in links)


def test_odd_texts(spark, sides):
    check(spark, [t for t in odd_texts() if len(t or "") < 6000] + TEXTS, sides)
    assert token_pair_scores(align_tokens(documents(spark, TEXTS).limit(0), BYTE_FILE, PIECE_FILE)).count() == 0


def test_random_characters_are_split_as_the_tokenizer_does(sides):
    draw, coder = random.Random(4), ByteLevelTokens(open(BYTE_FILE, "rb").read())
    ranges = [(32, 127), (9, 33), (0xA0, 0x250), (0x300, 0x370), (0x400, 0x460), (0x2000, 0x2070), (0x3040, 0x30FF),
              (0x4E00, 0x4F00), (0x1F600, 0x1F640)]
    texts = ["".join(chr(draw.randrange(*draw.choice(ranges[:draw.randint(1, 9)]))) for _ in range(60)) for _ in range(3000)]
    assert coder.encode(texts) == [sides[0](text)[0] for text in texts]


def test_lockstep_over_long_and_short_documents():
    draw = np.random.default_rng(5)
    sizes = [1, 3000, 40, 2, 9000]
    ends = [np.concatenate([np.append(np.flatnonzero(draw.random(n - 1) < share) + 1, n) + sum(sizes[:i])
                            for i, n in enumerate(sizes)]) for share in (0.5, 0.4)]
    bounds = np.cumsum([0, *sizes[:-1]])
    link_a, link_b, cut_a, cut_b = lockstep(*ends, *(np.searchsorted(side, bounds, side="right") for side in ends))
    starts = [np.concatenate([[0], side[:-1]]) for side in ends]
    overlap = (starts[0][:, None] < ends[1]) & (starts[1] < ends[0][:, None])
    assert sorted(zip(link_a, link_b)) == list(zip(*np.nonzero(overlap)))
    assert (ends[0][cut_a] == np.intersect1d(*ends)).all() and (ends[1][cut_b] == np.intersect1d(*ends)).all()


def test_given_tables(spark, sf001, sides):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for row in queries.aligned_tokens(spark, sf001).where("n_a < 1500").collect():
        a, b, links, groups = plain_alignment(texts[row.doc_id], sides)
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(links))
        assert row.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")
