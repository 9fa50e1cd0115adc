"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursepulse.llm.byte_pairs import WordEncoder, build_merge_ranks
from coursepulse.llm.texts import sanitized_text

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Larger batches have proportionally fewer distinct words to encode, but need more memory.
_BATCH_BYTES = 16 * 1024**2
_TEXTS_PER_OUTPUT_BATCH = 256


def tokenize_into_pieces(
    docs: DataFrame, max_tokens: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Return a row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded without special tokens, and ``eos_id`` is appended. Only documents longer
    than ``max_tokens`` are split, and every piece but the first is full. ``start`` is the piece's
    offset in its document, and ``ids`` holds little-endian uint32 values. The tokenizer file is read
    on the driver, and defaults to ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    Every input row produces pieces, including duplicates and null ids; other columns are ignored.
    A null or empty text is encoded as just ``eos_id``. Empty input returns no rows.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        tokenizer_path.read_text(encoding="utf-8")
    )
    merge_ranks = docs.sparkSession.sparkContext.broadcast(
        build_merge_ranks(tokenizer_json.value)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if merge_ranks.value:
            encode = WordEncoder.of(tokenizer, merge_ranks.value).encode
        else:
            encode = partial(_encode_texts, tokenizer)
        for batch in chain.from_iterable(map(_split_batch, batches)):
            encoded = encode(batch["text"])
            for offset in range(0, len(batch), _TEXTS_PER_OUTPUT_BATCH):
                doc_ids = batch["doc_id"].slice(offset, _TEXTS_PER_OUTPUT_BATCH)
                tokenized_docs = (
                    np.append(token_ids, eos_id)
                    for token_ids in islice(encoded, len(doc_ids))
                )
                yield _split_into_pieces(doc_ids, tokenized_docs, max_tokens)

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts_df.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _split_into_pieces(
    doc_ids: pa.Array, tokenized_docs: Iterator[np.ndarray], max_tokens: int
) -> pa.RecordBatch:
    doc_indices, pieces = [], []
    for doc_idx, token_ids in enumerate(tokenized_docs):
        ends = range(len(token_ids), 0, -max_tokens)[::-1]
        for piece_idx, (start, end) in enumerate(pairwise([0, *ends])):
            doc_indices.append(doc_idx)
            pieces.append(
                (
                    piece_idx,
                    start,
                    end - start,
                    token_ids[start:end].astype("<u4").tobytes(),
                )
            )
    arrow_types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
    columns = [doc_ids.take(doc_indices), *map(pa.array, zip(*pieces), arrow_types)]
    return pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids"])


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    num_slices = 1 + batch.nbytes // _BATCH_BYTES
    rows_per_slice = 1 + len(batch) // num_slices
    return (
        batch.slice(offset, rows_per_slice)
        for offset in range(0, len(batch), rows_per_slice)
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[list[int]]:
    return (
        tokenizer.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )
