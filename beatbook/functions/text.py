"""Column expressions for normalizing and comparing free text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    translate,
    trim,
    when,
)


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, allowing spaces, slashes, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def normalize_text(name: str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    text = trim(name)
    # Most labels are already uppercase, and the regex check is much cheaper than translate().
    uppercased = translate(text, ascii_lowercase, ascii_uppercase)
    return when(text.rlike("[a-z]"), uppercased).otherwise(text)


def fingerprint(text: Column) -> Column:
    """Return a shuffle key of at most 64 bytes: the text if shorter, otherwise its SHA-256."""
    return when(octet_length(text) < 64, text).otherwise(sha2(text, 256))


def words(name: str) -> Column:
    """Tokenize text into runs of Unicode letters and digits."""
    return regexp_extract_all(name, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
