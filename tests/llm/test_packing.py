import json
import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from coursepulse.llm import queries
from coursepulse.llm.bin_evolution import Island
from coursepulse.llm.byte_pairs import WordEncoder, build_merge_ranks
from coursepulse.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from coursepulse.llm.tokens import DEFAULT_TOKENIZER_FILE, tokenize_into_pieces
from tests import brute_force
from tests.building import make_df
from tests.comparing import collect_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    sort_rows,
    generate_text,
    write_corpus,
)

FRAGMENTS = (
    *(
        " ",
        " ",
        " ",
        "\n",
        "\t",
        " ",
        " ",
        "\x85",
        "the",
        "It",
        "'s",
        "'",
        "re",
        "é",
        "я",
    ),
    *("語", "😀", "12", ".", ",", "?!", "<|endoftext|>"),
)


def get_tokenizer_path(name=DEFAULT_TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_chunks(rows, max_tokens, name=DEFAULT_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for row in rows:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            0,
        ]
        start = 0
        length = len(token_ids) % max_tokens or max_tokens
        for piece in range(-(-len(token_ids) // max_tokens)):
            token_bytes = np.array(token_ids[start : start + length], "<u4").tobytes()
            yield row["doc_id"], piece, start, length, token_bytes
            start, length = start + length, max_tokens


def validate_and_count_sequences(placements, max_tokens):
    """Assert that sequences are contiguous from offset 0 and fit ``max_tokens``, then count them."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        *offsets, total = accumulate((length for _, length in pieces), initial=0)
        assert offsets == [offset for offset, _ in pieces] and total <= max_tokens
    return len(sequences)


def generate_triplet_lengths(num_bins):
    """Generate triplets that exactly fill ``num_bins`` bins of 1,000, a hard case for best fit."""
    rng = np.random.default_rng(7)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.concatenate([first, second, 1000 - first - second]).astype(np.int32)


def test_pieces_match_tokenizer_and_packing_is_near_optimal(spark, tmp_path):
    rng = random.Random(7)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 900))) for _ in range(150)]
    texts += [" a" * 2046, " a" * 2047, " a" * 2048, " a" * 4095]
    rows = [*EDGE_CASE_DOCUMENTS, *map(document, range(len(texts)), texts)]
    actual = collect_sorted_rows(
        queries.pack_documents(spark, write_corpus(tmp_path, rows))
    )

    expected = sort_rows(
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in reference_chunks(rows, 2048)
    )
    assert [row[:5] for row in actual] == expected
    num_sequences = validate_and_count_sequences(
        [(*row[5:], row[3]) for row in actual], 2048
    )
    assert num_sequences <= sum(row[3] for row in actual) / 2048 + 2


def test_word_encoder_matches_tokenizer(sample_dir):
    rng = random.Random(8)
    tokenizer_json = Path(get_tokenizer_path()).read_text(encoding="utf-8")
    characters = [
        chr(code) for code in range(0, 0x32000, 7) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *brute_force.table(sample_dir, "documents").text[:300],
        *("".join(rng.choices(FRAGMENTS, k=size % 30)) for size in range(3000)),
        *(
            "".join(f"{char}'s {char}. " for char in characters[i::100])
            for i in range(100)
        ),
        *("x" * 15_000, " " * 15_000 + "x", "a" + "\n" * 100_000),
    ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    actual = WordEncoder.of(tokenizer, build_merge_ranks(tokenizer_json)).encode(
        pa.array(texts)
    )
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [token_ids.tolist() for token_ids in actual] == [
        encoding.ids for encoding in expected
    ]

    reordered = json.loads(tokenizer_json)
    reordered["model"]["merges"].reverse()
    assert build_merge_ranks(json.dumps(reordered)) is None


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_pieces_round_trip_through_assembled_sequences(spark, name):
    rows = [document(n, generate_text(n, n)) for n in range(40)]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), 32, get_tokenizer_path(name)
    )
    packed_df = pack_pieces(pieces_df, 32, EvolutionConfig(pool_pieces=16, epochs=1))
    actual = [
        (
            piece["doc_id"],
            piece["piece"],
            token_bytes[4 * piece["offset"] :][: 4 * piece["length"]],
        )
        for _, token_bytes, pieces in collect_rows(assemble_sequences(packed_df))
        for piece in pieces
    ]
    assert sorted(actual) == [
        (*piece[:2], piece[4]) for piece in reference_chunks(rows, 32, name)
    ]


def test_island_model_outperforms_best_fit_decreasing(spark):
    lengths = generate_triplet_lengths(60)
    (greedy_packing,) = Island(lengths, 1000, np.random.default_rng(0)).populate(1)
    rows = ((length, "extra", "extra") for length in lengths)
    pieces_df = make_df(spark, rows, "length int, item string, offset string")
    packed_df = pack_pieces(pieces_df, 1000, EvolutionConfig(children=100))
    assert packed_df.columns == ["length", "item", "offset", "sequence_id"]
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert (
        validate_and_count_sequences(placements, 1000)
        <= 63
        < 68
        <= greedy_packing.max() + 1
    )


def test_crossover_produces_valid_packing_and_inherits_whole_bins():
    island = Island(generate_triplet_lengths(40), 1000, np.random.default_rng(1))
    (greedy_parent,), optimal_parent = island.populate(1), np.tile(
        np.arange(40, dtype=np.int32), 3
    )
    for _ in range(20):
        child = island.cross(greedy_parent, optimal_parent)
        bin_loads = np.bincount(child, island.lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 1000
        assert any(len(set(child[optimal_parent == bin_])) == 1 for bin_ in range(40))
