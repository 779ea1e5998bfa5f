"""Detect credentials using fixed regex patterns and formats learned from labelled examples.

One probabilistic automaton is learned per credential kind. Each long token is then scored by its likelihood
ratio against a background model of the corpus's ordinary tokens. Only shapes and prefixes are passed
downstream, so apart from their first few characters, secrets never leave the task that reads them.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierhouse.functions.names import column, columns
from tierhouse.llm.frames import ROW_STRUCT_COLUMN, unpack_columns
from tierhouse.llm.secret_formats import (
    BOUNDARY_SYMBOL,
    CLASS_SYMBOLS,
    CLASS_CHARS,
    MIN_EXAMPLES,
    SHAPE_TRANSLATION_TABLE,
    Format,
    TokenSpec,
    Transitions,
)
from tierhouse.llm.tasks import Columns, vectorized_column
from tierhouse.sources.scratch import materialize, staged

# Regex fragments for the assignment preceding a secret and for one character of its value.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
VALUE_CHAR = "[A-Za-z0-9+/_.=-]"

# Maps kind to (pattern, minimum secret length). The secret is the last group, or the whole match if there is none.
BASE_PATTERNS = {
    "assign": (f"{ASSIGNMENT}({VALUE_CHAR}+)", 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
LEARNED_KIND = "learned"

_EXAMPLES_SCHEMA = "examples array<struct<kind:string,head:string,shape:string>>"
_CANDIDATES_SCHEMA = (
    "base array<struct<kind:string,start:int,end:int>>,"
    " tokens array<struct<start:int,shape:string,heads:map<int,string>,covered:boolean>>"
)
_SPANS_SCHEMA = "spans array<struct<kind:string,start:int,end:int,bits:double>>"


def scan_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    *,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    examples_per_kind: int = 1_000,
    max_example_chars: int = 512,
    head_chars: int = 4,
    min_bits: float = 10.0,
) -> DataFrame:
    """Return each row's `keep` columns and its secret `spans` (`kind`, `start`, `end`, `bits`), sorted by start.

    Offsets are zero-based, end-exclusive and counted in code points. Matches of `BASE_PATTERNS` are always
    reported. Any other token is reported as `learned` if it is at least 2 ** `min_bits` times more likely under
    a learned format than under the background model; `bits` is the log2 of that ratio. Tokens consist of
    letters, digits, `+/_-` and any other characters in the training examples. The minimum token length is 16,
    or the length of the shortest example if lower. If a token contains such extra punctuation, the spans it
    delimits are scored too, and overlaps are resolved by highest score.

    Formats are learned from `credentials` (`kind`, `value`; `kind` should be low-cardinality) or, if omitted,
    from the base pattern matches. Training uses at most `examples_per_kind` distinct values of up to
    `max_example_chars` characters; longer secrets are still detected. Kinds with fewer than five examples are
    skipped. The first `head_chars` characters are learned as a literal prefix if many values share them. The
    background model is fitted on all ordinary tokens, without sampling.

    Null or empty text has no spans. Long text is scanned in full, in linear time. Duplicate rows and rows with
    null ids each get their own result. Empty input returns no rows. A `spans` column listed in `keep` is
    overwritten.
    """
    spark = docs.sparkSession
    if credentials is None:
        base_examples = vectorized_column(
            spark,
            partial(_extract_base_examples, head_chars=head_chars),
            _EXAMPLES_SCHEMA,
            column(text),
        )
        with staged(docs.select(F.inline(base_examples["examples"]))) as examples:
            token_spec = TokenSpec(
                _learn_formats(examples, examples_per_kind, max_example_chars)
            )
    else:
        token_spec = TokenSpec(
            _learn_formats(
                _extract_credential_shapes(credentials, head_chars),
                examples_per_kind,
                max_example_chars,
            )
        )
    candidates_col = vectorized_column(
        spark,
        partial(_find_candidates, tokens=token_spec, head_chars=head_chars),
        _CANDIDATES_SCHEMA,
        column(text),
    )
    scanned_docs = materialize(
        docs.select(
            F.struct(columns(keep)).alias(ROW_STRUCT_COLUMN),
            candidates_col.alias("found"),
        )
    )
    background = _count_class_transitions(
        scanned_docs.select(F.inline("found.tokens")).filter(~F.col("covered")),
        token_spec.marks,
    )

    def select_spans(candidates: dict) -> list[dict]:
        learned_spans = [
            {
                "kind": LEARNED_KIND,
                "start": token["start"] + start,
                "end": token["start"] + end,
                "bits": bits,
            }
            for token in candidates["tokens"]
            if not token["covered"]
            for bits, start, end in token_spec.likeliest(
                token["shape"], dict(token["heads"]), background, min_bits
            )
        ]
        coverage_mask = _build_coverage_mask(
            candidates["base"], max((span["end"] for span in learned_spans), default=0)
        )
        new_spans = [
            span
            for span in learned_spans
            if not coverage_mask[span["start"] : span["end"]].all()
        ]
        return sorted([*candidates["base"], *new_spans], key=lambda span: span["start"])

    def select_batch_spans(candidates_per_text: pa.Array) -> Columns:
        return {
            "spans": [
                select_spans(candidates)
                for candidates in candidates_per_text.to_pylist()
            ]
        }

    return unpack_columns(
        scanned_docs,
        spans=vectorized_column(
            spark, select_batch_spans, _SPANS_SCHEMA, F.col("found")
        )["spans"],
    )


def _find_base_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match, str]]:
    """Yield (row index, kind, match, secret value) for each base pattern match."""
    for kind, (pattern, min_length) in BASE_PATTERNS.items():
        regex = re.compile(pattern, re.ASCII)
        for index, text in _filter_matching_texts(texts, pattern):
            for match in regex.finditer(text):
                if len(value := match[regex.groups]) >= min_length:
                    yield index, kind, match, value


def _extract_base_examples(texts: pa.Array, head_chars: int) -> Columns:
    examples = [[] for _ in range(len(texts))]
    for index, kind, _, value in _find_base_matches(texts):
        examples[index].append(
            {
                "kind": kind,
                "head": value[:head_chars],
                "shape": value.translate(SHAPE_TRANSLATION_TABLE),
            }
        )
    return {"examples": examples}


def _find_candidates(texts: pa.Array, tokens: TokenSpec, head_chars: int) -> Columns:
    """Return base pattern matches and one entry per token, flagged `covered` if those matches fully cover it."""
    base_spans, candidate_tokens = ([[] for _ in range(len(texts))] for _ in range(2))
    for index, kind, match, _ in _find_base_matches(texts):
        base_spans[index].append(
            {"kind": kind, "start": match.start(), "end": match.end()}
        )
    for index, text in _filter_matching_texts(texts, tokens.pattern):
        coverage_mask = _build_coverage_mask(base_spans[index], len(text))
        for token_match in re.finditer(tokens.pattern, text):
            value, (start, end) = token_match[0], token_match.span()
            # A span may start inside a secret, so keep only prefixes a format already knows to avoid leaking it.
            prefixes = [
                (pos, prefix)
                for pos in tokens.starts(value)
                if (prefix := value[pos : pos + head_chars]) in tokens.heads
            ]
            shape = value.translate(SHAPE_TRANSLATION_TABLE)
            is_covered = bool(coverage_mask[start:end].all())
            candidate_tokens[index].append(
                {
                    "start": start,
                    "shape": shape,
                    "heads": prefixes,
                    "covered": is_covered,
                }
            )
    return {"base": base_spans, "tokens": candidate_tokens}


def _filter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row index, text) for matching texts, filtering in Arrow to avoid converting the rest to Python strings."""
    for index in np.flatnonzero(
        pc.match_substring_regex(texts, pattern).fill_null(False)
    ).tolist():
        yield index, texts[index].as_py()


def _build_coverage_mask(spans: list[dict], length: int) -> np.ndarray:
    mask = np.zeros(length, bool)
    for span in spans:
        mask[span["start"] : span["end"]] = True
    return mask


def _extract_credential_shapes(credentials: DataFrame, head_chars: int) -> DataFrame:
    prefix = F.left("value", F.lit(head_chars))
    shape = F.translate("value", CLASS_CHARS, CLASS_SYMBOLS)
    return credentials.select(
        "kind", prefix.alias("head"), shape.alias("shape")
    ).dropna()


def _learn_formats(
    examples: DataFrame, examples_per_kind: int, max_chars: int
) -> list[Format]:
    """Learn one format per kind from the `examples_per_kind` distinct examples with the lowest hashes.

    Each kind's hash threshold is derived from its count, so no task has to collect all examples of a kind.
    """
    distinct_examples = (
        examples.filter(F.length("shape").between(1, max_chars))
        .select("kind", "head", "shape")
        .distinct()
    )
    hashed_examples = distinct_examples.withColumn(
        "draw", F.xxhash64("head", "shape") / 2.0**64 + 0.5
    )
    # Oversample so the threshold almost never leaves a kind with fewer than `examples_per_kind` examples.
    expected_size = 2 * examples_per_kind + 100
    is_sampled = F.lit(False)
    for kind, count in distinct_examples.groupBy("kind").count().collect():
        is_sampled |= (F.col("kind") == kind) & (F.col("draw") <= expected_size / count)
    by_kind: dict[str, list[tuple[str, str]]] = {}
    for kind, prefix, shape, _ in sorted(
        hashed_examples.filter(is_sampled).collect(), key=lambda example: example.draw
    ):
        by_kind.setdefault(kind, []).append((prefix, shape))
    samples = [
        sorted_examples[:examples_per_kind] for sorted_examples in by_kind.values()
    ]
    return [Format.learn(sample) for sample in samples if len(sample) >= MIN_EXAMPLES]


def _count_class_transitions(
    tokens: DataFrame, token_symbols: Sequence[str]
) -> Transitions:
    """Estimate log2 transition probabilities from bigram counts over all tokens, with add-one smoothing."""
    symbols = dict.fromkeys([BOUNDARY_SYMBOL, *token_symbols])
    padded_shape = F.concat(F.lit(BOUNDARY_SYMBOL), "shape", F.lit(BOUNDARY_SYMBOL))
    bigrams = tokens.select(
        F.explode(F.regexp_extract_all(padded_shape, F.lit("(?=(..))"), 1)).alias(
            "pair"
        )
    )
    counts = Counter(dict(bigrams.groupBy("pair").count().collect()))
    totals = {
        first: sum(counts[first + second] + 1 for second in symbols)
        for first in symbols
    }
    return {
        (first, second): math.log2((counts[first + second] + 1) / totals[first])
        for first in symbols
        for second in symbols
    }
