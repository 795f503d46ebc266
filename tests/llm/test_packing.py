import bisect
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokemart.llm.packing import assemble_sequences, pack_pieces
from spokemart.llm.tokens import DEFAULT_VOCABULARY, WordEncoder, tokenize_into_pieces
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    make_edge_case_documents,
    table,
    add_conflicting_columns,
)

FRAGMENTS = [*" \n\n\t'.,!1AéÀíßжŁ×😀字\u00a0\u2003\u0085"]
FRAGMENTS += ["  ", "'s", "'ll", "the", " the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=4
)


def read_vocabulary(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_word_encoder_matches_tokenizer_ids(name):
    tokenizer = Tokenizer.from_str(read_vocabulary(name))
    encoder = WordEncoder(read_vocabulary(name), 20)

    @given(TEXTS)
    @settings(deadline=None, max_examples=1000)
    def assert_ids_match(texts):
        token_ids, offsets = encoder.encode(
            pa.array([text.encode() for text in texts], pa.binary())
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_ids_match()


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_gapless_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in packed_df.select(
        "sequence_id", "offset", "length"
    ).collect():
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(0).choices(range(1, 65), k=2000),
        random.Random(1).choices(range(13, 30), k=2000),
        [33] * 100 + [1] * 3000,
        [64] * 700 + [22] * 700,
    ],
    ids=["any", "awkward", "tiny", "hot"],
)
def test_sequence_count_is_within_tolerance_of_best_fit_decreasing(
    spark, configure, lengths
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    packed_df = pack_pieces(table(spark, "n long, length long", enumerate(lengths)), 64)
    assert collect_multiset(packed_df, "n", "length") == Counter(enumerate(lengths))
    assert (
        count_gapless_sequences(packed_df, 64)
        <= best_fit_decreasing(lengths, 64) * 1.005
    )


def test_packs_by_best_fit_and_prioritizes_longer_pieces(spark):
    lengths = [6, 7, 8, 2, 3, 4, None, 0]
    packed_df = pack_pieces(
        add_conflicting_columns(table(spark, "length long", zip(lengths))), 10
    )
    placements = {
        row.length: (row.sequence_id, row.offset) for row in packed_df.collect()
    }
    assert [placements[10 - length] for length in (6, 7, 8)] == [
        (placements[x][0], x) for x in (6, 7, 8)
    ]
    assert placements[None] == placements[0] == (None, None)
    assert_conflicting_columns_preserved(packed_df)
    with pytest.raises(ValueError, match="exceeds the capacity"):
        pack_pieces(table(spark, "length long", [(11,)]), 10)


def test_edge_case_documents_round_trip_through_packing(spark):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = Counter()
    rows = [*make_edge_case_documents(), (1, " the" * 127), (2, " the" * 128)]
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = sorted({0, *range(len(token_ids), 0, -128)})
        for piece_index, (start, end) in enumerate(pairwise(boundaries)):
            expected[
                doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()
            ] += 1

    packed_df = pack_pieces(
        tokenize_into_pieces(
            add_conflicting_columns(table(spark, "documents", rows)), 128
        ),
        128,
    )
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == count_gapless_sequences(packed_df, 128)
    unpacked = Counter(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, (start, end) in zip(row.doc_ids, pairwise([*row.offsets, 128]))
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected.elements())


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(tokenize_into_pieces(table(spark, "documents", []))).collect() == []
    )
