from math import inf
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from boardtape.llm import queries
from boardtape.llm.deobfuscation import (
    ViterbiDecoder,
    get_lattice_edges,
    deobfuscate_texts,
)
from boardtape.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    prose,
)
from tests.support import read_input, to_records, values

# Mild insults, with synthetic obfuscated spellings created for these tests.
INSULTS = ["nitwit", "dullard", "buffoon"]
OBFUSCATED_INSULTS = {
    "N1TW!T": "nitwit",
    "du11@rd": "dullard",
    "buff00n!": "buffoon!",
    "a n i t w i t.": "a nitwit.",
    "d.u.l.l.a.r.d": "dullard",
    "buuuufffffooooon": "buffoon",
    "nittwit": "nitwit",
    "8 u f f 0 0 n": "buffoon",
}


def make_labels_df(spark, labels):
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [{"doc_id": doc_id, "toxic": label} for doc_id, label in labels], schema
        )
    )


def make_toxic_text(seed, insult):
    return f"{prose(seed, 40)} Sovaki {insult} hamulo {prose(-seed, 60)} Sovaki {insult} hamulo."


@pytest.fixture(scope="module")
def model(spark):
    doc_ids = range(100, 500)
    rows = [
        make_document(n, make_toxic_text(n, INSULTS[n % 3] if n % 8 == 0 else "friend"))
        for n in doc_ids
    ]
    labels = [(n, int(n % 8 == 0)) for n in doc_ids] + [
        (104, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (9, 0),
        (77, 1),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, rows + EDGE_CASE_DOCUMENTS, clashing=True),
        make_labels_df(spark, labels),
    )


def test_deobfuscates_insults_and_only_lowercases_plain_text(spark, model):
    plain_texts = [prose(1), "It is 555-0100 to 10:30!\n", ""]
    texts = [*OBFUSCATED_INSULTS, *plain_texts, None]
    documents_df = make_documents_df(
        spark, [make_document(*pair) for pair in enumerate(texts)], clashing=True
    )
    restored = [
        text
        for _, text in values(
            deobfuscate_texts(documents_df, model.characters), "doc_id", "restored"
        )
    ]
    assert restored == [*OBFUSCATED_INSULTS.values(), *map(str.lower, plain_texts), ""]


@settings(max_examples=200, deadline=None, database=None)
@given(st.text("nitw1!7 .", max_size=6))
def test_viterbi_decoder_finds_minimum_cost_path(model, suffix):
    decoder = ViterbiDecoder(model.characters, beam=inf)
    span = "ni1" + suffix
    paths = [(0.0, "^", "")]
    for position in range(len(span)):
        paths = [
            (cost + channel_cost + lm_cost, next_context, text + candidate)
            for cost, context, text in paths
            for candidate, channel_cost in get_lattice_edges(span, position, context)
            for lm_cost, next_context in [decoder.advance(context, candidate)]
        ]
    scored_paths = [
        (cost + decoder.advance(context, " ")[0], text) for cost, context, text in paths
    ]
    min_cost = min(scored_paths)[0]
    assert decoder.restore(span) in {
        text for cost, text in scored_paths if cost < min_cost + 1e-9
    }


def test_drops_obfuscated_insults_and_keeps_clean_and_edge_case_documents(spark, model):
    toxic_rows = [
        make_document(n, make_toxic_text(n, insult))
        for n, insult in enumerate(OBFUSCATED_INSULTS, 1_000)
    ]
    clean_rows = [
        make_document(n, make_toxic_text(n, "friend")) for n in range(2_000, 2_030)
    ] + EDGE_CASE_DOCUMENTS
    documents_df = make_documents_df(spark, toxic_rows + clean_rows, clashing=True)
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert values(filtered_df, "doc_id", "text") == values(
        make_documents_df(spark, clean_rows), "doc_id", "text"
    )
    scores = dict(values(score_toxicity(documents_df, model), "doc_id", "toxicity"))
    assert (
        0 < min(scores.values()) == scores[1] == scores[2] == scores[3]
        and scores[9] == scores[10]
    )


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, "nitwit"), make_document(2, None)]]
)
def test_model_trained_without_labels_drops_no_rows(spark, rows):
    documents_df = make_documents_df(spark, rows)
    assert drop_toxic(
        documents_df, fit_toxicity_model(documents_df, make_labels_df(spark, []))
    ).count() == len(rows)


def test_toxicity_query_is_accurate_on_held_out_labels(spark, sample):
    scored = {
        row["doc_id"]: row for row in to_records(queries.toxicity_scores(spark, sample))
    }
    assert all(
        row["held_out"] == (crc32(str(n).encode()) % 4 == 2)
        for n, row in scored.items()
    )
    assert not any(
        scored[n]["held_out"]
        for n, in values(queries.read_training_labels(spark, sample), "doc_id")
    )
    held_out_labels = [
        row for row in read_input(sample, "labels") if scored[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                scored[row["doc_id"]]["predicted"]
                for row in held_out_labels
                if row["toxic"] == 1
            ]
        )
        >= 0.8
    )
    assert (
        np.mean(
            [
                scored[row["doc_id"]]["predicted"]
                for row in held_out_labels
                if row["toxic"] == 0
            ]
        )
        <= 0.05
    )
