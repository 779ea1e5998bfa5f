"""Exact substring deduplication across a corpus, using a partitioned suffix array.

A window is the first `min_bytes` of a suffix. Its anchor (minimizer) is the minimum hash of its substrings of
up to a third that length, so equal windows have equal anchors and adjacent windows usually share one.

1. Split texts into segments: runs of windows with the same anchor. Only anchors are shuffled, and a
   segment whose anchor occurs only once cannot contain a duplicate.
2. Shuffle the remaining segments by anchor and sort their suffixes. Among equal windows, all but the
   earliest are duplicates.
3. Salt skewed anchors that have too many windows for one task. The first occurrences within each salted
   group are then compared in a second pass, grouped by their full content.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.llm.frames import ROW_STRUCT_COLUMN, unpack_columns
from tierhouse.llm.suffix_sort import HASH_BASES, MAX_DEPTH, sort_suffixes
from tierhouse.llm.tasks import (
    Columns,
    map_chunks,
    map_groups,
    vectorized_column,
    slice_by_size,
)
from tierhouse.llm.vectorized import (
    to_binary_array,
    factorize,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)
from tierhouse.operators.joins import lookup_join
from tierhouse.sources.scratch import StagingArea, materialize, releasing_shuffles

# Documents are identified and ordered by id, then by a hash of the text.
_DOCUMENT_KEY_COLUMNS = ["id", "digest"]
_NULL_ID = 2**63 - 1

# Compute anchors in blocks of about 2**_STEP_BITS windows so the arrays fit in the CPU cache.
_STEP_BITS = 16
_SORT_BATCH_SIZE = 2**17


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    task_windows: int = 2**18,
) -> DataFrame:
    """Replace `text` with `kept`, the deduplicated UTF-8 bytes, and add `removed`, the deleted (`start`, `end`) spans.

    A byte is removed if it lies in a window of `min_bytes` bytes that also occurs earlier: in a document with a
    lower integer id, or earlier in the same document. Occurrences may overlap, never cross documents, and are
    matched against the original input. Spans are maximal and end-exclusive. A span can split a character, so
    `kept` is binary. `task_windows` limits memory per task and does not affect the result.

    Null text is treated as empty, and long text is not truncated. Null ids sort last, and different texts with
    the same id are ordered by hash. Rows with the same id and text count as one document and get the same
    result. Empty input returns no rows. Existing `kept` and `removed` columns are overwritten.
    """
    if not 1 <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 1 and {MAX_DEPTH}")
    spark = docs.sparkSession
    text_bytes = F.coalesce(column(text).cast("binary"), F.lit(b""))
    keyed_docs = docs.select(
        F.struct(columns(name for name in docs.columns if name != text)).alias(
            ROW_STRUCT_COLUMN
        ),
        F.coalesce(column(doc_id).cast("bigint"), F.lit(_NULL_ID)).alias("id"),
        F.xxhash64(text_bytes).alias("digest"),
        text_bytes.alias("data"),
    )
    texts = keyed_docs.select(*_DOCUMENT_KEY_COLUMNS, "data").filter(
        F.length("data") >= min_bytes
    )

    with releasing_shuffles(spark), StagingArea(spark) as staging:
        candidates = _find_candidate_segments(texts, min_bytes, task_windows, staging)
        window_runs = staging.store(
            _sort_segments(_with_segment_bytes(candidates, texts, min_bytes), min_bytes)
        )
        duplicates, unresolved = window_runs.filter(
            F.isnull("data")
        ), window_runs.filter(F.isnotnull("data"))
        if not unresolved.isEmpty():
            duplicates = duplicates.union(
                _sort_segments(_explode_windows(unresolved, min_bytes), min_bytes)
            )
        span = F.struct(
            "start", (F.col("start") + F.col("windows") + (min_bytes - 1)).alias("end")
        )
        spans_by_doc = materialize(
            duplicates.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
                F.collect_list(span).alias("cuts")
            )
        )

    schema = "kept binary, removed array<struct<start:int,end:int>>"
    joined = lookup_join(keyed_docs, spans_by_doc, _DOCUMENT_KEY_COLUMNS, "left")
    result = joined.withColumn(
        "result",
        vectorized_column(spark, _remove_spans, schema, F.col("data"), F.col("cuts")),
    )
    return unpack_columns(
        result, kept=F.col("result.kept"), removed=F.col("result.removed")
    )


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, task_windows: int, staging: StagingArea
) -> DataFrame:
    """Return segments whose anchor occurs more than once, each with the `group` key it will be sorted under."""
    schema = "id bigint, digest bigint, start int, windows int, anchor bigint, recurs boolean"
    with StagingArea(texts.sparkSession) as temp_staging:
        segments = temp_staging.store(
            map_chunks(
                texts,
                "data",
                partial(_split_into_segments, min_bytes=min_bytes),
                schema,
            )
        )
        anchor_stats = segments.groupBy("anchor").agg(
            F.sum(1 + F.col("recurs").cast("int")).alias("seen"),
            F.ceil(F.sum("windows") / task_windows).alias("parts"),
        )
        repeated_anchors = temp_staging.store(
            anchor_stats.filter(F.col("seen") > 1).drop("seen")
        )
        salt = F.pmod(F.xxhash64(*_DOCUMENT_KEY_COLUMNS, "start"), "parts")
        group_key = F.xxhash64("anchor", salt).alias("group")
        is_split = (F.col("parts") > 1).alias("is_split")
        candidates = lookup_join(
            segments.drop("recurs"), repeated_anchors, ["anchor"], "inner"
        )
        return staging.store(
            candidates.select(
                *_DOCUMENT_KEY_COLUMNS, "start", "windows", group_key, is_split
            )
        )


def _split_into_segments(batch: pa.RecordBatch, min_bytes: int) -> Iterator[Columns]:
    """Split texts into runs of windows that share an anchor.

    `recurs` flags segments that contain their anchor at several positions and so may have internal duplicates.
    """
    data, offsets = flatten_binary(batch["data"])
    blocks = []
    for block_start in range(0, len(data) - min_bytes + 1, 2**_STEP_BITS - min_bytes):
        hashes, positions = _compute_minimizers(
            data[block_start : block_start + 2**_STEP_BITS - 1], min_bytes
        )
        first, last = np.searchsorted(
            offsets, [block_start, block_start + len(positions) + min_bytes]
        )
        # Segments end at document boundaries as well as where the anchor changes.
        doc_bounds = (
            np.concatenate([offsets[first:last], offsets[first:last] - min_bytes + 1])
            - block_start
        )
        bounds = np.union1d(
            find_run_offsets(hashes[positions]), np.clip(doc_bounds, 0, len(positions))
        )
        starts, ends = bounds[:-1], bounds[1:]
        blocks.append(
            (
                starts + block_start,
                ends - starts,
                hashes[positions[starts]],
                positions[starts] != positions[ends - 1],
            )
        )

    starts, window_counts, anchors, has_repeated_anchor = map(
        np.concatenate, zip(*blocks)
    )
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_within_doc = starts + min_bytes <= offsets[doc_indices + 1]
    yield {
        **{
            name: batch[name].take(doc_indices[is_within_doc])
            for name in _DOCUMENT_KEY_COLUMNS
        },
        "start": (starts - offsets[doc_indices])[is_within_doc],
        "windows": window_counts[is_within_doc],
        "anchor": anchors[is_within_doc].view(np.int64),
        "recurs": has_repeated_anchor[is_within_doc],
    }


def _compute_minimizers(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the substring hash at each position, and the position of each window's leftmost minimum hash."""
    width = 1 << (max(min_bytes // 3, 1).bit_length() - 1)
    hashes = (data + np.uint64(1)) * np.uint64(HASH_BASES[0])
    covered = 1
    while covered < width:
        hashes = (
            (hashes ^ (hashes >> 29))[:-covered] * np.uint64(HASH_BASES[1])
            + hashes[covered:]
        ) * np.uint64(HASH_BASES[2])
        covered *= 2

    # Pack the position into the low bits so one sliding minimum finds both the hash and its position.
    minima = (hashes >> _STEP_BITS << _STEP_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, min_bytes - width + 1 - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return hashes, (minima & (2**_STEP_BITS - 1)).view(np.int64)


def _with_segment_bytes(
    candidates: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Attach each candidate segment's bytes.

    Segments are joined as one row per document and sliced in the task to avoid copying the text for each segment.
    """
    fields = ["start", "windows", "group", "is_split"]
    segments_by_doc = candidates.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
        F.collect_set(F.struct(fields)).alias("segments")
    )

    def extract_segments(batch: pa.RecordBatch) -> Iterator[Columns]:
        data, offsets = flatten_binary(batch["data"])
        doc_indices = batch["segments"].value_parent_indices().to_numpy()
        segments = batch["segments"].flatten()
        starts = offsets[doc_indices] + segments.field("start").to_numpy()
        lengths = segments.field("windows").to_numpy() + min_bytes - 1
        for low, high in slice_by_size(lengths, 8 * _SORT_BATCH_SIZE):
            yield {
                **{
                    name: batch[name].take(doc_indices[low:high])
                    for name in _DOCUMENT_KEY_COLUMNS
                },
                **{
                    name: segments.field(name)[low:high]
                    for name in ("start", "group", "is_split")
                },
                "data": to_binary_array(
                    data[concat_ranges(starts[low:high], lengths[low:high])],
                    lengths_to_offsets(lengths[low:high]),
                ),
            }

    schema = "id bigint, digest bigint, start int, group bigint, is_split boolean, data binary"
    return map_chunks(
        texts.dropDuplicates(_DOCUMENT_KEY_COLUMNS).join(
            segments_by_doc, _DOCUMENT_KEY_COLUMNS
        ),
        "data",
        extract_segments,
        schema,
    )


def _explode_windows(unresolved: DataFrame, min_bytes: int) -> DataFrame:
    """Explode unresolved runs into one row per window, keyed by content hash.

    Each window appears at most once per salted group of its anchor, so the new key is not skewed.
    """
    exploded = unresolved.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
    )
    window_bytes = F.substr("data", F.col("shift") + 1, F.lit(min_bytes))
    return exploded.select(
        *_DOCUMENT_KEY_COLUMNS,
        (F.col("start") + F.col("shift")).alias("start"),
        F.xxhash64(window_bytes).alias("group"),
        F.lit(False).alias("is_split"),
        window_bytes.alias("data"),
    )


def _sort_segments(segments: DataFrame, min_bytes: int) -> DataFrame:
    """Sort each group's suffixes and return runs of windows, given by `start` and the count `windows`.

    Duplicate runs have null `data`. First occurrences in a salted group keep their `data` for the second pass.
    """

    def sort_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        bounds = find_run_offsets(batch["group"].to_numpy())
        window_counts = (
            pc.binary_length(batch["data"]).to_numpy().astype(np.int64) - min_bytes + 1
        )
        for low, high in slice_by_size(
            np.add.reduceat(window_counts, bounds[:-1]), _SORT_BATCH_SIZE
        ):
            yield from _sort_groups(
                batch[bounds[low] : bounds[high]],
                np.diff(bounds[low : high + 1]),
                min_bytes,
            )

    schema = "id bigint, digest bigint, start int, windows int, data binary"
    return map_groups(segments, [*_DOCUMENT_KEY_COLUMNS, "start"], sort_batch, schema)


def _sort_groups(
    batch: pa.RecordBatch, group_sizes: np.ndarray, min_bytes: int
) -> Iterator[Columns]:
    """Yield duplicate and unresolved window runs. Rows must be in corpus order within each group.

    An exact copy of an earlier segment is reported as a duplicate in full, without sorting its suffixes.
    """
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    content_ids = factorize(
        (group_ids << 32) | batch["data"].dictionary_encode().indices.to_numpy()
    )
    is_copy = content_ids <= np.maximum.accumulate(
        np.concatenate([[-1], content_ids[:-1]])
    )
    window_counts = pc.binary_length(batch["data"]).to_numpy() - min_bytes + 1

    def build_runs(
        row_indices: np.ndarray,
        shifts: np.ndarray | int,
        counts: np.ndarray,
        data: pa.Array | None = None,
    ) -> Columns:
        doc_keys = {
            name: batch[name].take(row_indices) for name in _DOCUMENT_KEY_COLUMNS
        }
        starts = batch["start"].to_numpy()[row_indices] + shifts
        return {
            **doc_keys,
            "start": starts,
            "windows": counts,
            "data": pa.nulls(len(row_indices)) if data is None else data,
        }

    yield build_runs(np.flatnonzero(is_copy), 0, window_counts[is_copy])

    distinct_rows = np.flatnonzero(~is_copy)
    data, offsets = flatten_binary(batch["data"].take(distinct_rows))
    suffixes = concat_ranges(offsets[:-1], window_counts[distinct_rows])
    is_first = np.zeros(len(data), bool)
    is_first[
        sort_suffixes(
            data,
            suffixes,
            np.repeat(group_ids[distinct_rows], window_counts[distinct_rows]),
            min_bytes,
        )
    ] = True
    is_split = np.repeat(
        batch["is_split"].to_numpy(zero_copy_only=False)[distinct_rows],
        window_counts[distinct_rows],
    )
    for mask, is_duplicate in (
        (~is_first[suffixes], True),
        (is_first[suffixes] & is_split, False),
    ):
        segment_indices = np.repeat(
            np.arange(len(distinct_rows)), window_counts[distinct_rows]
        )[mask]
        positions = suffixes[mask]
        bounds = find_run_offsets(
            segment_indices, positions - np.arange(len(positions))
        )
        segment_indices, starts, counts = (
            segment_indices[bounds[:-1]],
            positions[bounds[:-1]],
            np.diff(bounds),
        )
        lengths = counts + min_bytes - 1
        run_bytes = (
            None
            if is_duplicate
            else to_binary_array(
                data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
            )
        )
        yield build_runs(
            distinct_rows[segment_indices],
            starts - offsets[segment_indices],
            counts,
            run_bytes,
        )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> Columns:
    data, offsets = flatten_binary(texts)
    doc_indices = cuts.value_parent_indices().to_numpy()
    spans = cuts.flatten()
    # Pad each text by one position so spans in adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = (
        padded_offsets[doc_indices] + spans.field(name).to_numpy()
        for name in ("start", "end")
    )
    coverage = np.cumsum(
        np.bincount(starts, minlength=padded_offsets[-1])
        - np.bincount(ends, minlength=padded_offsets[-1])
    )
    starts, ends = find_true_runs(coverage > 0)

    span_offsets = np.searchsorted(starts, padded_offsets)
    doc_starts = np.repeat(padded_offsets[:-1], np.diff(span_offsets))
    removed_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    retained_bytes = data[np.delete(coverage == 0, padded_offsets[1:] - 1)]
    return {
        "kept": to_binary_array(
            retained_bytes, offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
        "removed": pa.ListArray.from_arrays(
            span_offsets.astype(np.int32), removed_spans
        ),
    }
