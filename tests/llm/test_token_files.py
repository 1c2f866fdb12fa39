import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from saleslake.llm.queries import tokenizer_file
from saleslake.llm.token_files import BLOCK, PART_BYTES, TextEncoder, pack, read_token_files, unpack, write_token_files
from saleslake.session import fresh_dir
from tests.llm.corpora import documents, odd_texts, sentence


@pytest.mark.parametrize("size", [0, 1, 5, BLOCK - 1, BLOCK, 3 * BLOCK + 7])
@pytest.mark.parametrize("most", [1, 2, 2**9, 2**16, 2**32, 2**60 + 5, 2**64 - 1])
def test_words_round_trip(size, most):
    ids = np.random.default_rng(size).integers(0, most, size, dtype=np.uint64)
    words, blocks = pack(ids)
    assert (unpack(words, blocks) == ids).all()
    assert (unpack(words, blocks, 1, len(blocks) - 1) == ids[BLOCK:]).all() if size > BLOCK else True


def test_small_ids_take_little_room():
    assert len(pack(np.ones(BLOCK, np.uint32))[0]) == -(-BLOCK // 60)
    assert len(pack(np.full(3 * 300, 2**20 - 1))[0]) == 300


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizer_s_ids(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        content = file.read()
    plain, texts = Tokenizer.from_str(content), [
        *odd_texts()[1:8], "A\x0bB c\x0cD\x85x\xa0y z", "dog's 's ' s I'LL", "é ́x", "x.'s, y.. z., , a. b, é. 1. a",
        "<|endoftext|>hi <|endoftext|> <|ENDOFTEXT|>", "\x1ca\x1fb  \r\n c", "ΣΑΣ Σ", sentence(4, 300)]
    for most in (300_000, 10):
        encoder = TextEncoder(content, 1, most)
        for _ in range(2):
            ids, lengths = encoder.encode(pa.array([text.encode() for text in texts]))
            found = [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]]
            assert found == [[*plain.encode(text, add_special_tokens=False).ids, 1] for text in texts]


def test_encoder_gives_the_tokenizer_small_parts():
    """What the tokenizer holds doesn't grow with a batch of many new (here: made-up) words."""
    encoder, given = TextEncoder(Path(tokenizer_file()).read_text(encoding="utf-8"), 1), []
    plain = encoder.tokenizer

    class Watched:
        def encode(self, text, **options):
            given.append(len(text))
            return plain.encode(text, **options)

    encoder.tokenizer = Watched()
    texts = [" ".join(f"w{i}x{j}" for i in range(20_000)) for j in range(8)]
    ids, lengths = encoder.encode(pa.array(texts))
    assert sum(map(len, texts)) > PART_BYTES and max(given) < 50_000
    for text, part in zip(texts, np.split(ids, np.cumsum(lengths)), strict=False):
        assert part.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 1]


def test_files_hold_all_documents_in_order(spark):
    texts = odd_texts()
    docs = documents(spark, texts, ids=[30, 2, 17, 4, 5, 4, 9, 8, None, 1, 0])
    path = fresh_dir(spark, "tokens-test")
    write_token_files(docs.repartition(3), path, tokenizer_file())
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys) and len(rows) == len(texts)
    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    wanted = sorted([*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == wanted
    for row in rows:
        assert (row.start, 4 * row.n_tokens) == (start, len(row.ids))
        start += row.n_tokens


def test_empty_table(spark):
    path = fresh_dir(spark, "tokens-test")
    write_token_files(documents(spark, ["x"]).limit(0), path, tokenizer_file())
    assert read_token_files(spark, path).count() == 0


def test_given_tables(spark, sf001):
    from saleslake.llm.queries import token_documents
    plain, start = Tokenizer.from_file(tokenizer_file()), 0
    found = {r.doc_id: tuple(r)[1:] for r in token_documents(spark, sf001).collect()}
    for row in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect():
        ids = [*plain.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert found[row.doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
