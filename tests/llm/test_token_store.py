from __future__ import annotations

import io
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from dunlake.llm.encoder import Encoder
from dunlake.llm.queries import token_digests
from dunlake.llm.token_file import CorruptTokenFile, TokenFileReader, TokenFileWriter
from dunlake.llm.token_store import read_tokens, write_tokens
from tests.llm.support import open_corpus_database, table, tokenizer_path
from tests.support import assert_rows_equal


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("parse_special", [True, False])
def test_per_word_encoding_matches_reference_tokenizer(name, parse_special):
    rng = random.Random(3)
    fragments = [
        *"  \n\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u1680'sa7.é漢😀—<",
        "'ll",
        " the",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(20_000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    token_ids, offsets = Encoder(
        Tokenizer.from_file(tokenizer_path(name)), parse_special
    ).encode(pa.array(texts))

    tokenizer.encode_special_tokens = not parse_special
    expected = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [
        doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
    ] == [encoding.ids for encoding in expected]


def make_small_token_file(id_bytes=2):
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes)
    for doc_id, token_ids in [(None, [1, 2]), (7, [300, 400, 2]), (9, [2])]:
        writer.append(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_token_file_is_valid_zstandard_and_supports_random_access(id_bytes):
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(make_small_token_file(id_bytes), read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == [
        1,
        2,
        300,
        400,
        2,
        2,
    ]
    reader = TokenFileReader(io.BytesIO(make_small_token_file(id_bytes)))
    assert (reader.doc_ids, reader.starts.tolist(), reader.read(1).tolist()) == (
        [None, 7, 9],
        [0, 2, 5],
        [300, 400, 2],
    )


def test_corruption_is_detected_and_isolated_to_affected_frame():
    # Deliberately corrupt the file by changing one token ID in the second document.
    reader = TokenFileReader(
        io.BytesIO(
            make_small_token_file().replace((400).to_bytes(2, "little"), b"\x00\x01", 1)
        )
    )
    assert reader.read(2).tolist() == [2]
    with pytest.raises(CorruptTokenFile, match="Document 7"):
        reader.read(1)
    for truncated in (make_small_token_file()[:-1], b""):
        with pytest.raises(CorruptTokenFile):
            TokenFileReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_across_multiple_files(spark, spread_out, tmp_path):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long text é " * 100_000),
    ]
    rows += [(doc_id, f"document {doc_id}") for doc_id in range(10, 90)]
    output_dir = str(tmp_path / "token files")
    docs_df = table(spark, rows[::-1])
    assert (
        write_tokens(
            docs_df, output_dir, tokenizer_path(), 2, tokens_per_file=12
        ).count()
        > 16
    )
    (tmp_path / "token files" / "00000000-000000-lost.zst").write_bytes(
        b"left by a lost executor"
    )

    token_ids = reference_token_ids(text for _, text in rows)
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(doc_tokens), doc_tokens)
        for (doc_id, _), offset, doc_tokens in zip(rows, offsets, token_ids)
    ]
    assert_rows_equal(read_tokens(spark, output_dir), expected)
    assert_rows_equal(
        read_tokens(spark, output_dir, [-5, 3, 50, 999]),
        [row for row in expected if row[0] in (-5, 3, 50)],
    )
    with pytest.raises(AnalysisException):
        write_tokens(docs_df, output_dir, tokenizer_path(), 2)


def test_empty_table(spark, tmp_path):
    write_tokens(table(spark, []), str(tmp_path), tokenizer_path(), 2)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_corpus_digests_match_reference_tokenizer(spark, corpus):
    doc_ids, texts = zip(
        *open_corpus_database(corpus)
        .sql("SELECT doc_id, text FROM documents ORDER BY 1")
        .fetchall()
    )
    token_ids = reference_token_ids(texts)
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_rows_equal(token_digests(spark, corpus), expected)
