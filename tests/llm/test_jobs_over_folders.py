"""The text jobs over a folder of tables: the whole pipeline, and the digests that jobs return."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from samples import ODD_TEXTS, documents, prose, tokenizer
from shopaudit.llm import binary_packing, queries

PASSAGE = prose(900, 80)
# Made-up documents: good prose, copies of it, a passage pasted into two texts, and junk.
GOOD = {i: prose(i, 90 + i % 60) for i in range(240)}
COPIES = {500 + i: GOOD[i] for i in range(6)}
PASTED = {600: prose(601, 70) + "\n" + PASSAGE, 601: prose(602, 70) + "\n" + PASSAGE}
JUNK = {1000 + i: " | ".join(prose(i, 1) for _ in range(60)) for i in range(120)}


def ids_of(text: str | None, name: str) -> list[int]:
    library = Tokenizer.from_file(tokenizer(name))
    library.no_truncation()
    library.no_padding()
    return library.encode(text or "", add_special_tokens=False).ids


def decoded(ids: list[int], name: str) -> str:
    return Tokenizer.from_file(tokenizer(name)).decode(ids, skip_special_tokens=False)


def packed(ids: list[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    rows = [*(GOOD | COPIES | PASTED | JUNK).items()]
    docs = documents(spark, rows)
    docs.write.parquet(f"{out}/documents.parquet")
    docs.selectExpr("doc_id", "int(doc_id < 1000) AS quality").write.parquet(f"{out}/labels.parquet")
    return out


@pytest.fixture(scope="module")
def odd_folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("odd"))
    documents(spark, list(enumerate(ODD_TEXTS))).write.parquet(f"{out}/documents.parquet")
    return out


def test_pipeline_keeps_good_texts_once_and_whole(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    found: dict[int, list] = {}
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        found.setdefault(piece.doc_id, []).append(piece)
    kept = set(found)
    assert not kept & set(JUNK)
    assert not kept & set(range(6)) and kept >= set(COPIES)     # of equal texts the largest id stays
    assert len(kept & set(GOOD)) >= 0.97 * (len(GOOD) - len(COPIES))
    texts = GOOD | COPIES | PASTED
    for doc_id, own in found.items():
        ids = b"".join(bytes(p.ids) for p in own)
        assert len(ids) == 4 * own[0].doc_tokens
        if doc_id != 601:
            assert ids == packed([*ids_of(texts[doc_id], "word_bpe_49k.json"), 1])
    # The passage stays in the first text that holds it and is cut from the second.
    assert found[601][0].doc_tokens < 0.7 * found[600][0].doc_tokens


def test_stages_run_over_an_empty_table(spark, folder):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents(spark, []).columns
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).isEmpty()


def test_digests_are_those_of_the_library(spark, odd_folder):
    words = {i: ids_of(t, "word_bpe_49k.json") for i, t in enumerate(ODD_TEXTS)}
    for row in queries.encode_and_decode(spark, odd_folder).collect():
        ids = words[row.doc_id]
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(decoded(ids, "word_bpe_49k.json").encode()).hexdigest()
    for row in queries.document_token_counts(spark, odd_folder).collect():
        assert (row.n_tokens, row.over_limit) == (len(words[row.doc_id]), len(words[row.doc_id]) > 2048)
        assert row.n_bytes == len((ODD_TEXTS[row.doc_id] or "").encode())
    for row in queries.packed_sequences(spark, odd_folder).collect():
        own = [*words[row.doc_id], 1]
        assert row.doc_tokens == len(own)
        assert row.ids_crc32 == zlib.crc32(packed(own[row.start:row.start + row.length]))


def test_token_files_hold_the_documents_in_order(spark, odd_folder):
    start = 0
    rows = sorted(queries.token_file_round_trip(spark, odd_folder).collect())
    assert [r.doc_id for r in rows] == list(range(len(ODD_TEXTS)))
    for row in rows:
        ids = [*ids_of(ODD_TEXTS[row.doc_id], "byte_bpe_50k.json"), 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)


def test_each_length_has_its_own_bucket(spark, folder, tmp_path):
    pieces = binary_packing.pack(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer("word_bpe_49k.json"))
    out = str(tmp_path / "buckets")
    binary_packing.write_buckets(pieces, out)
    assert binary_packing.read_bucket(spark, out, 64).count() == pieces.where("length = 64").count() > 0
    whole = pieces.agg({"length": "sum"}).first()
    assert spark.read.parquet(out).agg({"length": "sum"}).first() == whole
    assert all(len(r.ids) == 4 * 32 for r in binary_packing.read_bucket(spark, out, 32).collect())
