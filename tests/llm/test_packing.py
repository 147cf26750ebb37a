import os
import random
import zlib
from array import array
from collections import Counter, defaultdict
from math import ceil
from statistics import pstdev

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm.packing import (
    Piece,
    attention_cost,
    pack_balanced_sequences,
    list_pieces,
    pack_documents,
)
from playledger.llm.tokens import TextEncoder, load_default_encoder
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    records,
    add_conflicting_columns,
)
from tests.support import to_sorted_tuples


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def get_reference_token_ids(tokenizer, text):
    return array("I", [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = TextEncoder(get_tokenizer_path(name), 2)
    rng = random.Random(0)
    parts = [*map(chr, range(256)), *"    İΣς́ K語🙂", "'s", "'LL", "the", "Tion"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(5_000)]
    texts += [
        f"a{first}{second}" for first in "zßàíÿÉ" for second in map(chr, range(256))
    ]
    for text in [
        *texts,
        generate_text(1),
        "a<|endoftext|>b",
        "a <|ENDOFTEXT|>",
        "y" * 3_000,
    ]:
        assert (
            encoder.encode(text.encode())
            == get_reference_token_ids(tokenizer, text).tobytes()
        ), text


def test_assigns_longest_piece_to_lowest_cost_sequence_with_capacity():
    # With sequences [6] and [4, 3], the first has fewer tokens but a higher attention cost (36 vs 25).
    first, second = pack_balanced_sequences([3, 6, 4, 2], capacity=10, break_even=1)
    assert (first, second) == (
        [Piece(1, 0, 6)],
        [Piece(2, 0, 4), Piece(0, 0, 3), Piece(3, 0, 2)],
    )


@given(st.lists(st.integers(1, 50), max_size=40))
@settings(database=None, deadline=None)
def test_packs_each_token_exactly_once_into_fewest_sequences(lengths):
    sequences = pack_balanced_sequences(lengths, capacity=16)
    assert len(sequences) == ceil(sum(lengths) / 16)
    assert all(0 < sum(piece.length for piece in pieces) <= 16 for pieces in sequences)
    packed_positions = [
        (d, pos)
        for pieces in sequences
        for d, s, n in pieces
        for pos in range(s, s + n)
    ]
    assert sorted(packed_positions) == [
        (d, pos) for d, length in enumerate(lengths) for pos in range(length)
    ]


def test_balances_attention_cost_better_than_concatenation():
    rng = random.Random(0)
    lengths = [min(600, int(rng.lognormvariate(4, 1)) + 1) for _ in range(3_000)]
    stream = [
        doc_index for doc_index, length in enumerate(lengths) for _ in range(length)
    ]
    concatenated = [
        Counter(stream[i : i + 2048]).values()
        for i in range(0, len(stream) - 2048, 2048)
    ]
    balanced = [
        [piece.length for piece in pieces]
        for pieces in pack_balanced_sequences(lengths, 2048, 256)
    ]

    def compute_cost_stddev(sequences):
        return pstdev(
            sum(attention_cost(length, 256) for length in sequence)
            for sequence in sequences
        )

    assert compute_cost_stddev(balanced) < compute_cost_stddev(concatenated) / 3


def test_documents_round_trip_through_packed_sequences(spark):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    rows = [
        *make_edge_case_rows(),
        *[(9, generate_text(9), "a")] * 200,
        *((n, generate_text(n), "a") for n in range(10, 60)),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs_df, load_default_encoder(), capacity=512, pool_bytes=40_000
    ).cache()
    sequences = {row["sequence_id"]: row for row in records(packed_df)}
    expected = [(row[0], get_reference_token_ids(tokenizer, row[1])) for row in rows]
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in expected}

    position_counts = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        records(list_pieces(packed_df)), key=lambda piece: piece["offset"]
    ):
        doc_key, start = (piece["doc_id"], piece["doc_tokens"]), piece["start"]
        ids = ids_by_doc[doc_key][start : start + piece["length"]].tobytes()
        assert piece["ids_crc32"] == zlib.crc32(ids)
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        assert sequences[piece["sequence_id"]]["ids"].startswith(
            ids, 4 * piece["offset"]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
        position_counts.update(
            (*doc_key, start + pos) for pos in range(piece["length"])
        )
    assert position_counts == Counter(
        (doc_id, len(ids), pos) for doc_id, ids in expected for pos in range(len(ids))
    )
    assert max(sequence_lengths.values()) == 512 and sum(
        sequence_lengths.values()
    ) > 0.97 * 512 * len(sequence_lengths)
    sequences_with_duplicates = (
        s for s, row in sequences.items() for p in row["pieces"] if p["doc_id"] == 9
    )
    assert len({sequence_id >> 32 for sequence_id in sequences_with_duplicates}) > 1
    packed_df.unpersist()


def test_packing_is_independent_of_input_partitioning(spark):
    docs_df = documents(spark, [(n, generate_text(n % 5)) for n in range(40)])
    baseline, repartitioned = (
        to_sorted_tuples(
            list_pieces(
                pack_documents(df, load_default_encoder(), 256, pool_bytes=8_000)
            )
        )
        for df in (docs_df, docs_df.repartition(3))
    )
    assert baseline == repartitioned
