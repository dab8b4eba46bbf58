import json
from array import array
from hashlib import sha256
from itertools import batched
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugeflow.llm.bpe import Decoder, Encoder, decode_tokens, encode_texts
from gaugeflow.llm.bpe_vocabulary import Vocabulary, compute_lookahead_bytes
from gaugeflow.llm.queries import TOKENIZER_FILE, compute_token_digests
from tests.helpers import to_multiset
from tests.llm import corpora

FRAGMENTS = [
    *"the ing a RE ' 's 're 'll ! !!! 12 ½ ΟΔΟΣ İ ß 漢 😀".split(),
    *"<|endoftext|> <|startoftext|> <| |>".split(),
    *" \n\t\x00\x1c\x85\xa0\u2000\u200b\u0301\u0323\u1100\u1161\u11a8\u212b\u0f73\uf900",
    "   ",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def pair(request, tokenizer_dir) -> tuple[Vocabulary, Tokenizer]:
    path = tokenizer_dir / request.param
    return Vocabulary.from_file(path), Tokenizer.from_file(str(path))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), st.integers(1, 20)
)
def test_encoder_matches_reference_for_any_chunk_size(pair, text, size):
    vocabulary, tokenizer = pair
    encoder = Encoder(vocabulary)
    packed = b"".join(encoder.feed("".join(chunk)) for chunk in batched(text, size))
    assert array(
        "i", packed + encoder.feed("", final=True)
    ).tolist() == reference_token_ids(tokenizer, text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 49_407), max_size=12),
    st.integers(1, 4),
)
def test_decoder_matches_reference_for_any_chunk_size(pair, ids, size):
    vocabulary, tokenizer = pair
    decoder = Decoder(vocabulary.spellings, vocabulary.separator)
    text = "".join(decoder.feed(list(chunk)) for chunk in batched(ids, size))
    assert text + decoder.feed([], final=True) == tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoinshr", "-=*'", "漢字é", " ", " \n\u2000", "\uf900"]
)
def test_encodes_very_long_word_in_constant_memory(pair, alphabet):
    vocabulary, tokenizer = pair
    text = "".join(Random(1).choices(alphabet, k=40_000))
    encoder = Encoder(vocabulary)
    packed = b""
    for chunk in batched(text, 333):
        packed += encoder.feed("".join(chunk))
        assert encoder.held_back <= 3 * vocabulary.lookahead + 30
    assert array(
        "i", packed + encoder.feed("", final=True)
    ).tolist() == reference_token_ids(tokenizer, text)


@pytest.mark.parametrize("size", [1, 333])
def test_collapses_whitespace_across_chunks(tokenizer_dir, tmp_path, size):
    spec = json.loads((tokenizer_dir / "byte_bpe_50k.json").read_text("utf-8"))
    spec["normalizer"] = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    path = tmp_path / "collapsing.json"
    path.write_text(json.dumps(spec))
    text = "".join(
        word + " \n\t" * i for i, word in enumerate(["", "it", "'s", "12!"] * 10)
    )
    encoder = Encoder(Vocabulary.from_file(path))
    packed = b""
    for chunk in batched(text, size):
        packed += encoder.feed("".join(chunk))
        assert encoder.held_back <= 30
    expected = reference_token_ids(Tokenizer.from_file(str(path)), text)
    assert array("i", packed + encoder.feed("", final=True)).tolist() == expected


def test_lookahead_follows_merge_chains_in_rank_order():
    token_sizes = dict.fromkeys("abcde", 1)
    right_to_left_merges = [("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    assert compute_lookahead_bytes(right_to_left_merges, token_sizes) == 5
    assert compute_lookahead_bytes(right_to_left_merges[::-1], token_sizes) == 2


def test_token_digests_match_reference(spark, recordings, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / TOKENIZER_FILE))
    expected = []
    for doc_id, text in corpora.read_table_rows(
        recordings / "sf0.001", "documents", "doc_id", "text"
    ):
        ids = reference_token_ids(tokenizer, text)
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert to_multiset(
        compute_token_digests(spark, str(recordings / "sf0.001"))
    ) == to_multiset(expected)


def test_edge_case_rows_round_trip(spark, tokenizer_dir):
    vocabulary = Vocabulary.from_file(tokenizer_dir / "byte_bpe_50k.json")
    long_text = corpora.generate_text(Random(1), 50_000).replace("a", "😀")
    rows = [*enumerate(corpora.EDGE_CASE_TEXTS), (None, long_text), (3, "one")]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, rows))
    result = decode_tokens(encode_texts(docs, vocabulary), vocabulary).collect()
    assert to_multiset((row.doc_id, row.decoded) for row in result) == to_multiset(
        (i, t or "") for i, t in rows
    )
    assert corpora.conflicting_columns_preserved(result)
    assert encode_texts(docs.limit(0), vocabulary).collect() == []

    invalid_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert to_multiset(
        decode_tokens(invalid_df, vocabulary).select("decoded")
    ) == to_multiset([("",), ("ab",)])


def test_rejects_unsupported_options(tokenizer_dir, tmp_path):
    spec = json.loads((tokenizer_dir / TOKENIZER_FILE).read_text("utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "NFKD"}})
    )
    with pytest.raises(ValueError, match="NFKD"):
        Vocabulary.from_file(tmp_path / "other.json")
