"""Test token counts against the tokenizer libraries and packing against a naive best fit."""

import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from meterbook.llm import encoder, queries
from meterbook.llm.arrow import slice_by_bytes
from meterbook.llm.encoder import Encoder, Vocabulary
from meterbook.llm.packing import OpenBins, assemble_sequences, pack_documents
from meterbook.llm.queries import tokenizer_file
from meterbook.llm.token_counts import count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, documents, prose, with_clashing_columns
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *("the", "It", "'s", "'", "s", "12", "3.5", "...", "é", "é", "Σ", "😀", "▁", "—"),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        " ",
        "\x85",
        "\x00",
        "\x1c",
    ),
    *("東京", "は", "。", "　", "<|endoftext|>", "<s>", "</s>"),
]


def awkward_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(1500)
    ]


def assert_encodings_match(
    text_encoder: Encoder, reference_encode, texts: list[str]
) -> None:
    expected = list(map(reference_encode, texts))
    token_ids, lengths = text_encoder.ids(pa.array(["left out", *texts])[1:])
    assert [
        encoding.tolist() for encoding in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == expected
    assert text_encoder.lengths(pa.array(texts)).tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_encoding_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr(encoder, "_REMEMBERED_BYTES", 100_000)
    path = os.path.join(os.path.dirname(tokenizer_file()), name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(path)

        def reference_encode(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

    else:
        reference_encode = SentencePieceProcessor(model_file=path).encode
    text_encoder = Encoder(Vocabulary.read(path))
    for texts in (*map(awkward_texts, range(4)), [""], [prose(1, 20_000)]):
        assert_encodings_match(text_encoder, reference_encode, texts)


def test_text_is_not_split_when_tokens_can_span_spaces():
    config = json.loads(Vocabulary.read(tokenizer_file()).content)
    config["pre_tokenizer"]["use_regex"] = False
    config["model"]["vocab"]["fĠ"] = 50_257
    first_merge = config["model"]["merges"][0]
    config["model"]["merges"].insert(
        0, "f Ġ" if isinstance(first_merge, str) else ["f", "Ġ"]
    )
    config_json = json.dumps(config)
    tokenizer = Tokenizer.from_str(config_json)
    text_encoder = Encoder(Vocabulary(".json", config_json.encode()))
    assert_encodings_match(
        text_encoder, lambda text: tokenizer.encode(text).ids, ["half of it"]
    )


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * 99] * 3 + ["x" * 9] * 60)
    assert [len(texts[batch_slice]) for batch_slice in slice_by_bytes(texts, 400)] == [
        3,
        30,
        30,
    ]
    assert list(slice_by_bytes(texts[:0], 400)) == []


def test_token_counts_match_reference_tokenizer_on_edge_case_rows(spark, library_ids):
    docs_df = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    token_counts_df = count_tokens(docs_df, tokenizer_file(), batch_bytes=1000)
    assert token_counts_df.columns == docs_df.columns
    expected = Counter((row[0], len(library_ids(row[1]))) for row in EDGE_CASE_ROWS)
    assert (
        Counter(collect_sorted_rows(token_counts_df, "doc_id", "n_tokens")) == expected
    )
    assert count_tokens(documents(spark, []), tokenizer_file()).collect() == []


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="neither"):
        count_tokens(documents(spark, []), "ranks.tiktoken")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 10), max_size=60), st.integers(1, 4))
def test_bitset_placement_matches_linear_scan_of_open_bins(lengths, max_open):
    bins = OpenBins(10, max_open)
    free_space_by_bin = {}
    next_bin_id = 0
    for length in lengths:
        candidates = [
            bin_id
            for bin_id in reversed(free_space_by_bin)
            if free_space_by_bin[bin_id] >= length
        ]
        bin_id = min(candidates, key=free_space_by_bin.get, default=next_bin_id)
        next_bin_id += not candidates
        free_space = free_space_by_bin.pop(bin_id, 10)
        if free_space > length:
            if len(free_space_by_bin) == max_open:
                del free_space_by_bin[
                    min(reversed(free_space_by_bin), key=free_space_by_bin.get)
                ]
            free_space_by_bin[bin_id] = free_space - length
        assert bins.place(length) == (bin_id, 10 - free_space)


def test_edge_case_documents_round_trip_through_packed_sequences(spark, library_ids):
    rows = [*EDGE_CASE_ROWS, *((100 + n, " a" * n) for n in (62, 63, 64, 127))]
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*library_ids(text), 2]
        end_offsets = range((len(token_ids) - 1) % 64 + 1, len(token_ids) + 1, 64)
        for piece_index, end in enumerate(end_offsets):
            expected[
                doc_id,
                piece_index,
                max(end - 64, 0),
                tuple(token_ids[max(end - 64, 0) : end]),
            ] += 1

    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, rows)), tokenizer_file(), 2, 64, 3
    )

    sequences = dict(
        collect_sorted_rows(assemble_sequences(pieces_df), "sequence_id", "ids")
    )
    actual = Counter()
    for piece in pieces_df.collect():
        token_ids = np.frombuffer(sequences[piece.sequence_id], "<u4")[piece.offset :][
            : piece.length
        ]
        actual[piece.doc_id, piece.piece, piece.start, tuple(token_ids.tolist())] += 1
    assert actual == expected
    assert max(map(len, sequences.values())) == 64 * 4
    assert pack_documents(documents(spark, []), tokenizer_file(), 2).collect() == []


def test_packing_is_independent_of_row_order_within_a_partition(spark):
    rows = [(doc_id, prose(doc_id, 5 + doc_id % 7)) for doc_id in range(50)]
    forward_result, reversed_result = (
        collect_sorted_rows(
            pack_documents(
                documents(spark, ordered_rows).coalesce(1), tokenizer_file(), 2, 100
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert forward_result == reversed_result


def test_jobs_count_tokens_and_pack_sample_with_low_padding_overhead(
    spark, corpus_dir, library_ids
):
    texts = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{corpus_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    token_ids_by_doc = {doc_id: library_ids(text) for doc_id, text in texts.items()}
    assert collect_sorted_rows(queries.token_counts(spark, corpus_dir)) == [
        (
            doc_id,
            len(text.encode()),
            len(token_ids_by_doc[doc_id]),
            len(token_ids_by_doc[doc_id]) > 1024,
        )
        for doc_id, text in texts.items()
    ]
    pieces = queries.best_fit_packing(spark, corpus_dir).collect()
    for piece in pieces:
        expected_ids = [*token_ids_by_doc[piece.doc_id], 2][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    total_tokens = sum(len(token_ids) + 1 for token_ids in token_ids_by_doc.values())
    assert sum(piece.length for piece in pieces) == total_tokens
    assert len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens / 1024
