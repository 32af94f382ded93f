import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from boardtape.llm import queries, words
from boardtape.llm.byte_pairs import (
    WordEncoder,
    read_tokenizer_json,
    get_tokenizer_path,
)
from boardtape.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, prose
from tests.support import read_input, values

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x85",
    "　",
    "\x1c",
    "́",
    "'s",
    "'",
    ".",
    ",",
    "!!",
    "aaa",
    " Été",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "<|ENDOFTEXT|>"])
    | st.text(max_size=4)
).map("".join)


def encode_with_tokenizer(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_array_encoder(encoder, text):
    return encoder.encode(encoder.cut(pa.array([text])).strings().to_pylist())[
        0
    ].tolist()


@pytest.fixture(
    scope="module", params=[queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def both(request):
    tokenizer_json = read_tokenizer_json(get_tokenizer_path(request.param))
    return Tokenizer.from_str(tokenizer_json), WordEncoder(tokenizer_json)


@settings(max_examples=400, deadline=None, database=None)
@given(TEXT_STRATEGY)
def test_token_ids_match_reference_tokenizer(both, text):
    tokenizer, encoder = both
    assert encode_with_array_encoder(encoder, text) == encode_with_tokenizer(
        tokenizer, text
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.text("ab ?", max_size=20))
def test_out_of_order_and_cross_word_merges_match_reference_tokenizer(text):
    merges = [("ab", "a"), ("a", "b"), ("b", " "), ("a", "a"), ("aa", "aa")]
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*"ab ", *map("".join, merges)])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    assert encode_with_array_encoder(
        WordEncoder(tokenizer.to_str()), text
    ) == encode_with_tokenizer(tokenizer, text)


def test_word_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(words, "MEMO_BYTES", 1)
    tokenizer_json = read_tokenizer_json(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    tokenizer = Tokenizer.from_str(tokenizer_json)
    counter = TokenCounter(tokenizer_json)
    for text in map(prose, range(4)):
        assert counter(pa.array([text, ""])).to_pylist() == [
            len(encode_with_tokenizer(tokenizer, text)),
            0,
        ]


def test_rejects_unsupported_tokenizer_model(tmp_path):
    Tokenizer(models.BPE({"?": 0}, [], unk_token="?")).save(
        str(tmp_path / "tokenizer.json")
    )
    with pytest.raises(ValueError, match="unk_token"):
        read_tokenizer_json(str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "none"])
def test_count_tokens_handles_edge_cases_and_empty_input(spark, rows):
    path = get_tokenizer_path(queries.COUNTING_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    token_counts = values(
        count_tokens(make_documents_df(spark, rows, clashing=True), path),
        "text",
        "n_tokens",
    )
    assert len(token_counts) == len(rows)
    assert all(
        count == len(encode_with_tokenizer(tokenizer, text))
        for text, count in token_counts
    )


def test_token_count_query_matches_reference_for_every_document(spark, tiny):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = [
        (
            row["doc_id"],
            len(row["text"].encode()),
            count := len(encode_with_tokenizer(tokenizer, row["text"])),
            count > 2_048,
        )
        for row in read_input(tiny, "documents")
    ]
    assert values(queries.document_token_counts(spark, tiny)) == sorted(expected)
