"""Text normalization for comparing inconsistently entered values."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark SQL has no Unicode normalization function, but it bundles this ICU class.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(text: Column) -> Column:
    """Trim, uppercase and NFC-normalize the text. Return null if it is empty after trimming."""
    upper = F.upper(F.trim(text))
    composed = F.java_method(F.lit(_NORMALIZER), F.lit("compose"), upper, F.lit(False))
    return F.when(
        F.trim(text) != "", F.when(_is_ascii(text), upper).otherwise(composed)
    )


def normalize_email(email: Column) -> Column:
    """Trim the address and lowercase ASCII letters only. Return null if it is empty after trimming."""
    trimmed = F.trim(email)
    lowercased = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(
        trimmed != "", F.when(_is_ascii(email), F.lower(trimmed)).otherwise(lowercased)
    )


def _is_ascii(text: Column) -> Column:
    """Check for ASCII-only text, the common case, where a much cheaper expression gives the same result."""
    return F.octet_length(text) == F.length(text)
