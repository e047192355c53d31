"""Validate the SQL and array implementations of byte-level BPE against reference tokenizers."""

import random
from collections import Counter
from contextlib import closing
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import pretokens
from linkloom.llm.byte_pairs import SqlCodec, decode_ids, encode_texts
from linkloom.llm.pretokens import (
    SPLIT_PATTERN,
    TextEncoder,
    character_classes,
    split_pretokens,
)
from linkloom.llm.token_counts import ArrayMerger, count_tokens
from linkloom.llm.vocabulary import DEFAULT_RANK_FILE, read_json_file, read_rank_file
from tests.llm.brute_force import (
    as_bytes,
    json_token_counts,
    rank_encoder,
    tokenizer_path,
)
from tests.llm.samples import (
    make_documents,
    preserves_conflicting_columns,
    multiset,
    random_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [*"'''  stdm\n\t\x1c\x85\xa0\x00é語7²😀!S", "re", "ve", "ll", "l", "r"]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (None, " "),
        (3, "it's \n\n  done  "),
        (3, "it's \n\n  done  "),
    ],
    (3, "<|endoftext|> a <|endoftext|><|endoftext|>"),
    (4, "a\x00b 語😀\U0010ffff"),
    (5, random_text(200_000, 1)),
    (6, "b" + "a" * 20_000),
]


@pytest.fixture(scope="module", params=["arrays", "sql", "sql, many languages"])
def encoders(request):
    """Yield this package's encoder and the reference encoder for the same rank file."""
    filename = (
        "byte_bpe_multi_50k.tiktoken" if "many" in request.param else DEFAULT_RANK_FILE
    )
    vocabulary = read_rank_file(tokenizer_path(filename))
    with closing(SqlCodec(vocabulary)) as codec:
        merge = ArrayMerger(vocabulary) if request.param == "arrays" else codec.merge
        yield TextEncoder(vocabulary, character_classes(), merge), rank_encoder(
            filename
        )


def assert_same_ids(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode(pa.array(texts)).to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=8))
def test_pretokens_match_split_pattern(texts):
    words, offsets = split_pretokens(pa.array(texts), character_classes())
    words = words.cast(pa.string()).to_pylist()
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [words[start:end] for start, end in pairwise(offsets)] == expected


@settings(deadline=None, max_examples=25)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=30))
def test_token_ids_match_reference_for_arbitrary_text(encoders, texts):
    assert_same_ids(encoders, texts)


@pytest.mark.parametrize("piece_bytes, seam_tokens, size", [(64, 4, 3000), (5, 1, 100)])
def test_token_ids_match_reference_for_long_words(
    encoders, monkeypatch, piece_bytes, seam_tokens, size
):
    monkeypatch.setattr(pretokens, "PIECE_BYTES", piece_bytes)
    monkeypatch.setattr(pretokens, "SEAM_TOKENS", seam_tokens)
    monkeypatch.setattr(pretokens, "MAX_REMEMBERED_BYTES", 0)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in ("ab", "etaoinsh", "01", "語é")
    ]
    assert_same_ids(
        encoders, [*texts, "." + "-" * size + "=" * size, "\n" * size, "ÃÂ" * size]
    )


def test_encodes_and_decodes_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "token_ids")
    rows = encode_texts(docs, read_rank_file(), decode=True).collect()
    assert multiset(rows, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(rows)
    for row in rows:
        assert row.token_ids == rank_encoder().encode_ordinary(row.text or "")
        assert row.decoded == as_bytes(row.text)


def test_decodes_ids_to_bytes_when_truncated_mid_character(spark):
    truncated_ids = rank_encoder().encode_ordinary("a 語")[:-1]
    rows = [
        (1, truncated_ids),
        (2, None),
        (3, []),
        (4, [-1, truncated_ids[0], None, 10**6]),
    ]
    decoded = decode_ids(
        table(spark, rows, "n INT, token_ids ARRAY<INT>"), read_rank_file()
    )
    expected = [rank_encoder().decode_bytes(truncated_ids), b"", b"", b"a"]
    assert [row.decoded for row in sorted(decoded.collect())] == expected


def test_counts_tokens_in_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS), "n_tokens")
    rows = count_tokens(docs, read_json_file()).collect()
    assert multiset(rows, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS
    ) and preserves_conflicting_columns(rows)
    assert [row.n_tokens for row in rows] == json_token_counts(
        [row.text for row in rows]
    )


def test_rank_file_counts_special_tokens_as_plain_text(spark):
    counts = count_tokens(
        make_documents(spark, [(1, "<|endoftext|>")]), read_rank_file()
    )
    assert counts.first().n_tokens == len(
        rank_encoder().encode_ordinary("<|endoftext|>")
    )


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        read_json_file(tokenizer_path("word_bpe_49k.json"))
