"""Pack documents into fixed-length token sequences with few splits and little padding.

A document is split only if it exceeds the sequence length. The histogram of piece lengths is solved as a
cutting-stock problem. The pieces are then ranked by length, and each range of ranks is assigned to the
slots that one pattern has for that length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.cutting_stock import Pattern, plan_patterns
from tierhouse.llm.frames import (
    ROW_STRUCT_COLUMN,
    range_join,
    pack_columns,
    integer_divide,
    unpack_columns,
)
from tierhouse.llm.tasks import Columns, map_chunks
from tierhouse.llm.tokens import BATCH_BYTES, ID_TYPE, encoder
from tierhouse.llm.vectorized import to_binary_array, concat_ranges
from tierhouse.operators.ordering import with_row_numbers
from tierhouse.sources.scratch import materialize

SEQUENCE_TOKENS = 1024


def pack_documents(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = SEQUENCE_TOKENS, **options
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence. `options` are passed to `split_into_pieces`."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs, tokenizer_file, max_tokens, **options), max_tokens
    )


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    *,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of `max_tokens` plus any remainder.

    Returns `doc_id`, `start` (the piece's token offset in the document), `length`, `doc_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. The executors must be able to read `tokenizer_file`.

    A null or empty text yields only `end_id`, and long texts are encoded in full. Every row is a separate document,
    even if it is a duplicate or its id is null. Empty input gives empty output; other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        ids, offsets = encoder(tokenizer_file).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        doc_tokens = np.diff(offsets)
        piece_counts = -(-doc_tokens // max_tokens)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_tokens
        piece_offsets = np.append(offsets[doc_indices] + starts, len(ids))
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": starts,
            "length": np.diff(piece_offsets),
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids, piece_offsets * ID_TYPE.itemsize),
        }

    texts_df = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    schema = f"doc_id {texts_df.dtypes[0][1]}, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_chunks(texts_df, "text", split_batch, schema, BATCH_BYTES)


def assign_pieces_to_sequences(
    pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, **solver_options
) -> DataFrame:
    """Add `sequence_id` and `offset`, both contiguous from 0, to rows with `doc_id`, `start` and `length`.

    Pieces of equal length are ranked by hash, so the documents in a sequence are unrelated. Only the ranking
    keys are sorted; the other columns are shuffled at most once. Existing `sequence_id` and `offset` columns
    are replaced. `solver_options` are passed to `plan_patterns`.
    """
    piece_hash = F.xxhash64("doc_id", "start")
    materialized_df = materialize(
        pack_columns(
            pieces,
            piece=F.monotonically_increasing_id(),
            length=F.col("length"),
            draw=piece_hash,
        )
    )
    is_valid = F.col("length").between(1, max_tokens)
    histogram = dict(
        materialized_df.groupBy(F.when(is_valid, F.col("length"))).count().collect()
    )
    if None in histogram:
        raise ValueError(f"every piece needs a length between 1 and {max_tokens}")

    ranked_df = with_row_numbers(
        materialized_df.drop(ROW_STRUCT_COLUMN),
        [F.col("length"), F.col("draw"), F.col("piece")],
        "rank",
    )
    placement_ranges = list(
        _iter_placement_ranges(
            plan_patterns(histogram, max_tokens, **solver_options), histogram
        )
    )
    index = F.col("rank") - F.col("low")
    pieces_per_sequence = F.col("side_by_side")
    placement_schema = "first_sequence bigint, first_offset bigint, side_by_side bigint"
    assignments_df = range_join(
        ranked_df, "rank", placement_ranges, placement_schema
    ).select(
        "piece",
        (F.col("first_sequence") + integer_divide(index, pieces_per_sequence)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + index % pieces_per_sequence * F.col("length")).alias(
            "offset"
        ),
    )
    return unpack_columns(
        materialized_df.join(assignments_df, "piece"),
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its `ids` padded to `max_tokens`, its unpadded `length` and its `pieces`."""
    piece_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    sequences_df = assigned_pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("length"),
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            ids,
            max_tokens * ID_TYPE.itemsize,
            F.lit(np.array([pad_id], ID_TYPE).tobytes()),
        ).alias("ids"),
        "length",
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def _iter_placement_ranges(
    plan: Mapping[Pattern, int], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield rank ranges as (low, high, first sequence, first offset, pieces per sequence)."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    first_sequence = 0
    for pattern, sequence_count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, pieces_per_sequence in Counter(pattern).items():
            low = next_rank[length]
            next_rank[length] += sequence_count * pieces_per_sequence
            yield low, next_rank[length], first_sequence, offset, pieces_per_sequence
            offset += length * pieces_per_sequence
        first_sequence += sequence_count
