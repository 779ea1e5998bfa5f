"""Recognizers built from the secret scan's fixed patterns, so credentials and PII are masked in a single pass."""

from pyspark.sql import functions as F

from tierhouse.llm.personal_data import Recognizer
from tierhouse.llm.secret_scan import ASSIGNMENT, BASE_PATTERNS, VALUE_CHAR


def _make_recognizer(kind: str, pattern: str, hint: str) -> Recognizer:
    return Recognizer(
        kind,
        pattern,
        F.isnotnull,
        0.9,
        ("key", "password", "secret", "token"),
        is_base=True,
        hint=hint,
    )


CREDENTIAL_RECOGNIZERS = (
    # Enforce the minimum length in the regex so a short value cannot hide the next secret, as in "secret: token: ...".
    _make_recognizer(
        "secret",
        f"{ASSIGNMENT}{VALUE_CHAR}{{{BASE_PATTERNS['assign'][1]},}}",
        hint="[:=]",
    ),
    _make_recognizer("access_key", BASE_PATTERNS["access"][0], hint="AKIA"),
    _make_recognizer("hex_key", BASE_PATTERNS["hex"][0], hint=""),
)
