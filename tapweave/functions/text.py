"""Parsing, normalization and hashing of string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any number with up to 18 digits fits in a bigint.
NUMBER_PATTERN = "[0-9]{1,18}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Test whether all of `text` matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_number(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return F.when(is_full_match(text, NUMBER_PATTERN), text.try_cast("bigint"))


def normalize_name(name: Column) -> Column:
    """Normalize a name's Unicode form (NFKC), case and spacing, preserving accents.

    Spark has no Unicode normalization function but bundles ICU, so the few non-ASCII names are
    normalized with ICU to avoid serializing rows to a Python worker. Without an explicit
    collation, `lower` would depend on the JVM locale.
    """
    nfkc = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), name, F.lit(True)
    )
    normalized = F.when(F.octet_length(name) > F.length(name), nfkc).otherwise(name)
    lowercased = F.lower(F.collate(normalized, "UNICODE")).cast("binary").cast("string")
    return F.trim(F.regexp_replace(lowercased, " {2,}", " "))


def pseudonymize(number: Column, salt: str) -> Column:
    """Return the SHA-256 hex digest of `salt:number`, or null if `number` is null."""
    return F.sha2(F.concat(F.lit(f"{salt}:"), number.cast("string")), 256)
