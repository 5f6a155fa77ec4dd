"""Test token encoding, counting and storage against reference tokenizers run on full texts."""

import hashlib
import random
import zlib
from itertools import accumulate, chain
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from pricelake.llm import byte_bpe, memo, queries, transducer
from pricelake.llm.token_counts import count_tokens, scan_counts
from pricelake.llm.token_files import TokenStore, compress_planes, decompress_planes
from pricelake.llm.tokenizing import PieceEncoder, resolve_tokenizer_path
from tests.comparison import query_rows, collect_tuples
from tests.llm.texts import (
    documents,
    odd_texts,
    get_physical_plan,
    rank_tokenizer,
    generate_edge_case_texts,
    with_conflicting_columns,
    word_ids,
)

RANKS = resolve_tokenizer_path(queries.BYTE_BPE_RANKS_FILE)
WORDS = resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE)


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def sample(sample_dir) -> list[tuple]:
    return query_rows(
        sample_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1"
    )


@pytest.fixture(scope="module")
def machine() -> transducer.CountingTransducer:
    return transducer.CountingTransducer(Path(WORDS).read_text("utf-8"))


def test_edge_case_encoding_matches_tiktoken_and_round_trips(spark):
    docs_df = with_conflicting_columns(
        documents(spark, odd_texts()), "n_tokens TOKEN_IDS fields a.b"
    )
    result_df = byte_bpe.decode(byte_bpe.encode(docs_df, RANKS), RANKS).orderBy(
        "doc_id"
    )
    for row, text in zip(result_df.toArrow().to_pylist(), odd_texts(), strict=True):
        assert row["token_ids"] == rank_tokenizer().encode_ordinary(text or "")
        assert (row["text"], row["decoded_text"]) == (text, text or "")
        assert (
            row["token_starts"]
            == rank_tokenizer().decode_with_offsets(row["token_ids"])[1]
        )
        assert (
            row["n_tokens"] == len(row["token_ids"])
            and row["fields"] == row["a.b"] == "junk"
        )


def test_tokens_that_split_a_character_share_its_span(spark):
    row = byte_bpe.encode(documents(spark, ["é😀 x"]), RANKS).first()
    assert list(zip(row.token_starts, row.token_ends)) == [
        (0, 1),
        (1, 2),
        (1, 2),
        (2, 4),
    ]


def test_truncated_characters_and_unknown_ids_decode_to_replacement_character(spark):
    head, tail = rank_tokenizer().encode_ordinary("😀")
    id_lists = [[head], [head, tail], [None, -1, 2**40], [], None]
    decoded_df = byte_bpe.decode(
        spark.createDataFrame(zip(id_lists), "token_ids ARRAY<BIGINT>"), RANKS
    )
    assert [row.decoded_text for row in decoded_df.collect()] == [
        "�",
        "😀",
        "�" * 3,
        "",
        "",
    ]
    assert decoded_df.first().decoded_bytes == rank_tokenizer().decode_bytes([head])


@pytest.mark.parametrize(
    "name", [queries.BYTE_BPE_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_piece_encoding_matches_full_text_encoding_when_cache_overflows(name):
    encoder = PieceEncoder(
        byte_bpe.tokenizer_definition(resolve_tokenizer_path(name)), memo_bytes=1000
    )
    for seed in range(3):
        texts = generate_edge_case_texts(1500, seed)
        expected = [rank_tokenizer(name).encode_ordinary(text) for text in texts]
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_one_megabyte_cache_holds_twelve_thousand_pieces():
    rng = random.Random(0)
    texts = [
        "".join(" " + "".join(rng.choices("aeinorst", k=8)) for _ in range(12_000))
    ]
    encoder = PieceEncoder(Path(WORDS).read_text("utf-8"), memo_bytes=1 << 20)
    encoder.encode(pa.array(texts))
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == word_ids(texts)
    assert (
        sum(
            len("".join(call.args[0]).split())
            for call in encoder.tokenizer.method_calls
        )
        < 12
    )


def test_plain_words_are_encoded_as_one_text_unless_a_word_is_split():
    encoder = PieceEncoder(Path(WORDS).read_text("utf-8"))
    encoder.tokenizer = Mock(wraps=encoder.tokenizer)
    for texts, expected_fallback_calls in (
        ([" Soja\ncafé", " 中文 xyzzyq"], 0),
        ([" İzmir", " milho"], 1),
    ):
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == word_ids(texts)
        assert encoder.tokenizer.encode.call_count == expected_fallback_calls


@pytest.mark.parametrize("by_word", [True, False])
def test_hash_collisions_do_not_affect_token_ids(monkeypatch, by_word):
    monkeypatch.setattr(memo, "_WEIGHTS", np.zeros(256, np.uint64))
    encoder = PieceEncoder(Path(WORDS).read_text("utf-8"), by_word)
    for texts in (
        [""],
        [" ", "a", "b"],
        ["", *generate_edge_case_texts(200)],
        ["b", " ", "c", "a"],
    ):
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == word_ids(texts)


def test_sample_digests_match_tiktoken(spark, sample_dir, sample):
    expected = [
        (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            len(text),
        )
        for doc_id, text in sample
        for ids in [rank_tokenizer().encode_ordinary(text)]
        for payloads in [(pack_token_ids(ids), text.encode())]
    ]
    assert (
        sorted(collect_tuples(queries.byte_bpe_round_trip(spark, sample_dir)))
        == expected
    )


@pytest.mark.parametrize("chunk_length", [1, 5, 127])
def test_counts_are_independent_of_chunk_boundaries(machine, chunk_length):
    rng = random.Random(chunk_length)
    unspaced_texts = [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("ab", "eth", "!.?", "中文字")
    ]
    texts = [
        *generate_edge_case_texts(1500),
        *unspaced_texts,
        "x" + "a" * 700,
        "ha" * 300,
        "." * 333,
        "",
    ]
    assert scan_counts(machine, texts, chunk_length).tolist() == list(
        map(len, word_ids(texts))
    )


def test_counts_are_correct_across_unicode_and_after_transducer_reset(
    machine, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 100)
    for code_points in (
        range(0x2200),
        range(0x2200, 0xD800, 13),
        range(0xE000, 0x20000, 17),
    ):
        texts = [
            f"a{chr(code_point)}é{chr(code_point)}!" for code_point in code_points
        ]
        assert scan_counts(machine, texts, 7).tolist() == list(
            map(len, word_ids(texts))
        )


def test_edge_case_counts_match_reference_without_a_shuffle(spark):
    texts = [*odd_texts(), "a " * 2048, "a " * 2049]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_bytes over_limit"), WORDS
    )
    assert sorted(
        collect_tuples(counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"))
    ) == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 2048)
        for doc_id, (text, ids) in enumerate(zip(texts, word_ids(texts), strict=True))
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="can be compiled"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_plane_compression_round_trips_and_detects_corruption(plane_bits):
    ids = np.random.default_rng(0).integers(2**32, size=1001, dtype=np.uint32)
    planes = compress_planes(ids, plane_bits)
    assert len(planes) == 32 // plane_bits
    assert decompress_planes(planes, len(ids)).tolist() == ids.tolist()
    # Flip one bit to simulate corruption.
    planes[0] = planes[0][:20] + bytes([planes[0][20] ^ 1]) + planes[0][21:]
    with pytest.raises(zstandard.ZstdError):
        decompress_planes(planes, len(ids))


@pytest.mark.parametrize(("block_ids", "plane_bits"), [(1, 8), (7, 1), (1 << 16, 8)])
def test_token_store_round_trips_all_documents_in_order(
    cramped, tmp_path, block_ids, plane_bits
):
    texts = odd_texts() if block_ids > 7 else [None, "", *generate_edge_case_texts(25)]
    rows = [
        (None, "no id"),
        (-1, "one id"),
        (-1, "one id"),
        (-1, "twice"),
        *enumerate(texts),
    ]
    shuffled_rows = random.Random(0).sample(rows, len(rows))
    docs_df = with_conflicting_columns(
        cramped.createDataFrame(shuffled_rows, "doc_id INT, text STRING"), "shard start"
    )
    store = TokenStore(cramped, str(tmp_path / "tokens"))
    store.write(docs_df, WORDS, end_id=1, block_ids=block_ids, plane_bits=plane_bits)

    expected_ids = [[*ids, 1] for ids in word_ids([text for _, text in rows])]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert collect_tuples(store.documents().orderBy("start")) == [
        (doc_id, offset, len(ids), pack_token_ids(ids))
        for (doc_id, _), offset, ids in zip(rows, offsets, expected_ids)
    ]
    assert store.read_ids(5, 9).tolist() == list(chain(*expected_ids))[5:9]
    partial_block_counts = (
        store.index().where(f"n_ids != {block_ids}").groupBy("shard").count().collect()
    )
    assert all(row["count"] == 1 for row in partial_block_counts)
    assert store.index().select("shard").distinct().count() > 1


def test_sample_counts_and_stored_tokens_match_reference(spark, sample_dir, sample):
    expected_ids = word_ids([text for _, text in sample])
    counts = sorted(
        collect_tuples(
            queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens")
        )
    )
    assert [count for _, count in counts] == list(map(len, expected_ids))
    offsets = accumulate((len(ids) + 1 for ids in expected_ids), initial=0)
    assert sorted(collect_tuples(queries.token_file_round_trip(spark, sample_dir))) == [
        (doc_id, offset, len(ids) + 1, zlib.crc32(pack_token_ids([*ids, 1])))
        for (doc_id, _), offset, ids in zip(sample, offsets, expected_ids)
    ]


def test_empty_input_returns_empty_results(spark, tmp_path):
    empty_df = documents(spark, [])
    store = TokenStore(spark, str(tmp_path / "tokens"))
    store.write(empty_df, WORDS, end_id=1)
    assert store.documents().isEmpty() and not len(store.read_ids(0, 9))
    assert byte_bpe.decode(byte_bpe.encode(empty_df, RANKS), RANKS).collect() == []
    assert count_tokens(empty_df, WORDS).collect() == []
