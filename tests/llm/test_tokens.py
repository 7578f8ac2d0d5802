"""Token ids, token files and packed sequences against the tokenizers library itself."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from tokenizers import Tokenizer

from samples import ODD_TEXTS, documents, prose, tokenizer
from shopaudit.llm import binary_packing, chunk_bpe, token_frames
from shopaudit.llm.encoding import encoder

WORDS, BYTES = "word_bpe_49k.json", "byte_bpe_50k.json"


def library(name: str) -> Tokenizer:
    out = Tokenizer.from_file(tokenizer(name))
    out.no_truncation()
    out.no_padding()
    return out


def sample_rows() -> list[tuple[int, str | None]]:
    shared = prose(1, 900)
    texts = [*ODD_TEXTS, *(prose(i, 40 * i) for i in range(2, 12)),
             shared, prose(20, 50) + " " + shared, shared + "x" + shared, shared[7:], prose(21, 30_000)]
    return [(i * 3, t) for i, t in enumerate(texts)] + [(6, " ")]


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_ids_and_decoded_text_equal_the_library(spark, name):
    rows, plain = sample_rows(), library(name)
    got = chunk_bpe.encode_documents(documents(spark, rows), tokenizer(name)).collect()
    want = []
    for doc_id, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, plain.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got)) == sorted(want)


def test_shared_chunks_are_encoded_once():
    coder = chunk_bpe.ChunkEncoder(tokenizer(WORDS))
    shared = prose(3, 5_000)
    coder.encode([shared])
    before = coder.encoded
    coder.encode([prose(4, 20) + " " + shared, shared])
    assert before > 10 and coder.encoded - before <= 4


def test_an_empty_table_has_no_ids_pieces_or_files(spark):
    empty = documents(spark, [])
    assert chunk_bpe.encode_documents(empty, tokenizer(WORDS)).isEmpty()
    assert binary_packing.pack(empty, tokenizer(WORDS)).isEmpty()
    manifest = token_frames.write_token_files(empty, tempfile.mkdtemp(), tokenizer(BYTES))
    assert token_frames.read_token_files(spark, manifest).isEmpty()


def test_token_files_give_back_every_document(spark):
    rows, plain = sample_rows(), library(BYTES)
    folder = tempfile.mkdtemp()
    manifest = token_frames.write_token_files(documents(spark, [*rows, (None, "no id")]), folder, tokenizer(BYTES))
    got = sorted((r.doc_id, r.start, bytes(r.ids)) for r in token_frames.read_token_files(spark, manifest).collect())
    packed = {i: np.asarray([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t in rows}
    assert [(i, ids) for i, _, ids in got] == sorted((i, packed[i]) for i, _ in rows)
    start = 0
    for _, at, ids in sorted(got, key=lambda r: r[1]):
        assert at == start
        start += len(ids) // 4


def test_one_document_is_read_alone_and_damage_is_noticed(tmp_path):
    path = str(tmp_path / "tokens.zst")
    out = token_frames.TokenFileWriter(path)
    parts = {i: np.arange(i * 50, dtype="<u4").tobytes() for i in (1, 4, 9)}
    for doc_id, ids in parts.items():
        out.add(doc_id, ids)
    out.close()
    reader = token_frames.TokenFile(path)
    assert reader.find(4) == [parts[4]] and reader.find(5) == []
    data = bytearray((tmp_path / "tokens.zst").read_bytes())
    data[int(reader.starts[1]) + 9] ^= 0xFF
    (tmp_path / "damaged.zst").write_bytes(data)
    damaged = token_frames.TokenFile(str(tmp_path / "damaged.zst"))
    assert damaged.find(9) == [parts[9]]
    with pytest.raises(Exception):
        damaged.find(4)


def test_pieces_are_powers_of_two_and_rebuild_each_document(spark):
    rows, plain = [r for r in sample_rows() if r[0] != 6], library(WORDS)
    got = binary_packing.pack(documents(spark, rows), tokenizer(WORDS)).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    pieces: dict[int, list] = {}
    for r in got:
        assert r.length & (r.length - 1) == 0 and r.length <= 2048 and r.offset == 0
        pieces.setdefault(r.doc_id, []).append(r)
    for doc_id, text in rows:
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    with pytest.raises(ValueError):
        binary_packing.pack(documents(spark, rows), tokenizer(WORDS), longest=1000)


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_made_up_words_have_the_ids_of_the_library(name):
    rng, plain = np.random.default_rng(7), library(name)
    parts = ["a", "aa", "th", "ing", "Sch", "é", "ñ", "ß", "ll", "漢", "и", "ст", "x", "İ", "ǆ", "1", "'s", "-", "$$", ".", ",", "\n", "\x01"]
    words = ["".join(rng.choice(parts, rng.integers(1, 12))) for _ in range(20_000)] + ["a" * k for k in range(1, 130)]
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder(tokenizer(name)).encode(texts)]
    assert got == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
