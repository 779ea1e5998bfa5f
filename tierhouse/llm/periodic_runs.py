"""Detect consecutively repeated word sequences in text and collapse each run to a single period.

Such repetition comes from generated text, broken templates and keyword stuffing. Texts are processed
independently, so this takes one pass and no shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column
from tierhouse.llm.frames import pack_columns, unpack_columns
from tierhouse.llm.synchronising import find_runs
from tierhouse.llm.tasks import Columns, vectorized_column
from tierhouse.llm.vectorized import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    split_words,
)

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = (
    "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
)


def find_periodic_runs(
    docs: DataFrame, *, min_repeats: int = 4, min_words: int = 6, text: str = "text"
) -> DataFrame:
    """Add `runs`, each with its `start`, `length` and `period` in words, and the `collapsed` text.

    Words are delimited by spaces, tabs and line breaks, compared exactly and indexed from 0. A run is a maximal
    periodic span with at least `min_words` words and `min_repeats` repetitions of its smallest period. All runs
    are returned, including overlapping and nested ones, ordered by start and then period. `collapsed` drops
    the words after the first period of each run and joins the remaining words with single spaces.

    Rows are independent, so duplicates and nulls in other columns pass through. A null, empty or blank text has
    no runs and collapses to an empty string. Long texts are searched in full, for periods of any length.
    Empty input gives empty output, and existing `runs` and `collapsed` columns are replaced.
    """
    if min_repeats < 3:
        raise ValueError("a run needs at least three periods")

    def detect_and_collapse(texts: pa.Array) -> Columns:
        words = split_words(texts)
        runs = find_runs(words.ids, words.per_text, min_repeats)
        runs = runs[runs[:, 2] >= min_words]
        run_structs = pa.StructArray.from_arrays(list(runs[:, 1:].T), _RUN_FIELDS)
        return {
            "runs": _group_by_text(run_structs, runs[:, 0], len(texts)),
            "collapsed": _collapse_runs(words, runs),
        }

    result_df = pack_columns(
        docs,
        found=vectorized_column(
            docs.sparkSession, detect_and_collapse, _RESULT_SCHEMA, column(text)
        ),
    )
    return unpack_columns(
        result_df, runs=F.col("found.runs"), collapsed=F.col("found.collapsed")
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the first run with the highest length-to-period ratio, compared exactly, or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)


def _collapse_runs(words: Words, runs: np.ndarray) -> pa.Array:
    text_indices, starts, lengths, periods = runs.T
    keep_mask = np.ones(len(words.ids), bool)
    keep_mask[
        concat_ranges(
            lengths_to_offsets(words.per_text)[text_indices] + starts + periods,
            lengths - periods,
        )
    ] = False
    remaining_words = _group_by_text(
        words.vocabulary.take(words.ids[keep_mask]),
        words.owners[keep_mask],
        len(words.per_text),
    )
    return pc.binary_join(remaining_words, pa.scalar(" ", words.vocabulary.type))


def _group_by_text(
    values: pa.Array, text_indices: np.ndarray, text_count: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(text_count + 1)).astype(np.int32),
        values,
    )
