import functools
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortlab.llm.simple8b import BLOCK_IDS, PackedIds
from cohortlab.llm.token_files import (
    TokenFile,
    read_token_files,
    get_tokenizer_path,
    write_token_files,
)
from cohortlab.llm.tokenizing import Encoder
from cohortlab.sources.filesystem import PathError
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text

BYTE_BPE_TOKENIZER_FILE = "byte_bpe_50k.json"
FRAGMENTS = [*"aZ1é漢😀'. \n\t\0  \x1c_`{[@", "'s", "'ll", "the", "  ", "<|endoftext|>"]


@functools.cache
def library(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def forgetful_encoder(name: str) -> Encoder:
    return Encoder(get_tokenizer_path(name).read_text(), max_remembered=40)


def test_packed_word_matches_hand_computed_value():
    packed = PackedIds.encode(np.array([4095, 0, 50_000, 2], np.uint32))
    assert packed.words[0] == 12 << 60 | 3 << 45 | 0 << 30 | 1 << 15 | 4096
    assert packed.escapes.tolist() == [50_000]


@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=12),
    st.integers(1, 60),
    st.data(),
)
@settings(deadline=None)
def test_packed_ids_round_trip_for_any_range(runs, code_bits, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [rng.integers(0, 2**bits, count, np.uint64) for bits, count in [(0, 0), *runs]]
    )
    packed = PackedIds.encode(ids, code_bits)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert packed.decode(dtype=np.uint64).tolist() == ids.tolist()
    assert packed.decode(start, stop, np.uint64).tolist() == ids[start:stop].tolist()


def test_large_outlier_ids_do_not_increase_packed_word_count():
    ids = np.full(BLOCK_IDS, 5, np.uint32)
    baseline = PackedIds.encode(ids)
    ids[::50] = 2**32 - 1
    assert len(PackedIds.encode(ids).words) == len(baseline.words) == 52


@pytest.mark.parametrize("name", [BYTE_BPE_TOKENIZER_FILE, "word_bpe_49k.json"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
@settings(deadline=None, max_examples=200)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids = forgetful_encoder(name).encode(pa.array(texts, pa.string()))
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.row(i).tolist() for i in range(len(texts))] == expected


def test_documents_round_trip_in_order_across_multiple_files(spark, tmp_path):
    rows = [
        (seed * 37 % 101, generate_text(seed, 200, "bb")) for seed in range(101)
    ] + EDGE_CASE_ROWS
    output_dir = tmp_path / "my tokens"
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        get_tokenizer_path(BYTE_BPE_TOKENIZER_FILE),
        end_id=7,
        ids_per_file=9000,
    )
    actual = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    assert len(list(output_dir.glob("*.s8b"))) > 5
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in actual] == np.cumsum(
        [0] + [row.n_tokens for row in actual[:-1]]
    ).tolist()
    expected = (
        (
            row[0],
            *library(BYTE_BPE_TOKENIZER_FILE)
            .encode(row[1] or "", add_special_tokens=False)
            .ids,
            7,
        )
        for row in rows
    )
    assert Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == Counter(expected)


def test_rejects_corrupted_file():
    content = TokenFile(
        pa.array([1]), np.array([0, 3]), PackedIds.encode(np.arange(3, dtype=np.uint32))
    ).to_bytes()
    assert TokenFile.from_bytes(content).ids.decode().tolist() == [0, 1, 2]
    for corrupted in (content[:-1], content[:-1] + b"?", b"?" + content[1:], b""):
        with pytest.raises(ValueError, match="token file"):
            TokenFile.from_bytes(corrupted)


def test_handles_empty_input_and_rejects_non_empty_output_dir(spark, tmp_path):
    write = functools.partial(
        write_token_files,
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(BYTE_BPE_TOKENIZER_FILE),
        0,
    )
    write()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(PathError, match="not empty"):
        write()
