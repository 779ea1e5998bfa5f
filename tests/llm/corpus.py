"""Synthetic text generators and simple, non-distributed reference implementations of the operators."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from tierhouse.llm.queries import get_tokenizer_path
from tierhouse.sources.raw import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "an ber cho dé el fu gor hi ïs jo ka lem mo nu or pe qui ra st tion ul ve wh ñe".split()

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "rank",
    "key",
    "group",
    "size",
    "length",
    "position",
    "spans",
    "kept",
    "shard",
    "low",
    "a.b",
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, schema: str = DOCUMENT_SCHEMA, num_partitions: int = 3):
    """Create a repartitioned DataFrame from `rows`, with `CONFLICTING_COLUMNS` appended."""
    extra_schema = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    df = create_dataframe(
        spark,
        [(*row, *[None, "x"] * (len(CONFLICTING_COLUMNS) // 2), "y") for row in rows],
        f"{schema}, {extra_schema}",
    )
    return df.repartition(num_partitions)


def shingles(text: str | None, width: int = 5) -> Counter:
    words = WORD_PATTERN.findall(text or "")
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    )


def reference_similarity(x: Counter, y: Counter) -> float:
    """Compute the probability Jaccard similarity directly from its definition."""
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(
            n * max(a / x_weight, b / y_weight)
            for (a, b), n in weight_pair_counts.items()
        )
        for (x_weight, y_weight), count in weight_pair_counts.items()
        if x_weight and y_weight
    )


def brute_force_duplicate_classes(
    texts: list[str | None], threshold: float = 0.8
) -> list[int]:
    """Label each text with the lowest index in its duplicate class."""
    shingle_counts, labels = [shingles(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if labels[i] != labels[j] and not shingle_counts[i].keys().isdisjoint(
            shingle_counts[j]
        ):
            if (
                reference_similarity(shingle_counts[i], shingle_counts[j])
                >= threshold - 1e-9
            ):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def reference_remove_repeats(
    texts: list[str | None], min_bytes: int
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Deduplicate substrings in corpus order, returning the retained bytes and removed spans of each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            window = data[start : start + min_bytes]
            if window in seen:
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
            seen.add(window)
        retained_bytes = b"".join(
            data[match.start() : match.end()]
            for match in re.finditer(b"\0+", duplicate_mask)
        )
        results.append(
            (
                retained_bytes,
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            )
        )
    return results


def reference_quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def base_personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in rules.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def brute_force_periodic_runs(
    words: list, min_repeats: int = 4, min_words: int = 6
) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run, found by comparing the sequence with itself at every shift."""
    word_ids: dict = {}
    symbols = np.array([word_ids.setdefault(word, len(word_ids)) for word in words])
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        for match in re.finditer(
            b"\1\1*", (symbols[:-period] == symbols[period:]).tobytes()
        ):
            if len(match[0]) + period >= max(min_words, min_repeats * period):
                periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_indices = {
        index
        for start, length, period in runs
        for index in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def reference_run_report(words: list[str]) -> tuple:
    runs = brute_force_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join(
        f"{start},{length},{period}\n" for start, length, period in runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(runs),
        *top_run_stats,
        sha256(serialized_runs),
        sha256(reference_collapse_runs(words, runs)),
    )


def tokenize_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def ngram_buckets(
    text: str | None, max_words: int = 3, num_buckets: int = 10_000
) -> list[int]:
    words = tokenize_words(text)
    spans = [
        (start, start + n)
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    ]
    return [
        zlib.crc32(" ".join(words[start:end]).encode()) % num_buckets
        for start, end in spans
    ]


def reference_importance_sample(
    rows: list[tuple], target_texts: list, percent: int, min_words: int, seed: int
) -> list[tuple]:
    """(id, features, weight, score, rank, words) of each row of (id, text)."""
    features = [ngram_buckets(text) for _, text in rows]
    source_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in ngram_buckets(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }

    def score_document(doc_id: int | None, buckets: list[int]) -> tuple:
        uniform = (
            int(sha256(f"{seed}" if doc_id is None else f"{seed}:{doc_id}")[:8], 16)
            + 0.5
        ) / 2**32
        weight = sum(log_ratios[bucket] for bucket in buckets)
        return (
            doc_id,
            len(buckets),
            weight,
            weight + math.floor(-1000 * math.log(-math.log(uniform))),
        )

    results = [
        score_document(doc_id, buckets) for (doc_id, _), buckets in zip(rows, features)
    ]
    word_counts = [len(tokenize_words(text)) for _, text in rows]
    eligible_indices = [
        index for index, count in enumerate(word_counts) if count >= min_words
    ]
    eligible_indices.sort(
        key=lambda index: (-results[index][3], rows[index][0] is None, rows[index][0])
    )
    ranks = {
        index: rank
        for rank, index in enumerate(
            eligible_indices[: percent * len(eligible_indices) // 100], 1
        )
    }
    return [
        (*result, ranks.get(index), word_counts[index])
        for index, result in enumerate(results)
    ]


def reference_document_pieces(rows: list[tuple]) -> list[tuple]:
    """Split each (id, text) row into pieces of (id, start, length, token ids as bytes, document token count)."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces_by_start = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        pieces += [
            (doc_id, start, len(piece), piece.tobytes(), len(token_ids))
            for start, piece in pieces_by_start.items()
        ]
    return pieces


def assert_sequences_are_gapless(packed_pieces: list) -> None:
    sequence_lengths = Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 1024
    )


def count_first_fit_decreasing_bins(lengths: list[int]) -> int:
    """Return the number of 1,024-token sequences used by first-fit decreasing bin packing."""
    remaining_capacities = [1024] * len(lengths)
    for length in sorted(lengths, reverse=True):
        remaining_capacities[
            next(
                index
                for index, capacity in enumerate(remaining_capacities)
                if capacity >= length
            )
        ] -= length
    return sum(capacity < 1024 for capacity in remaining_capacities)
