"""Small column expressions used across operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens import config


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decline(decision: str | Column) -> Column:
    """True when a recorded decision is a decline, ignoring case and surrounding space."""
    return F.coalesce(F.lower(F.trim(col(decision))) == F.lit("decline"), F.lit(False))


def micros(ts: str | Column) -> Column:
    """Microseconds since the epoch, the ordering key of time-range window frames."""
    return F.unix_micros(col(ts).cast("timestamp"))


def bucket_start(ts: str | Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    us = micros(ts)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size))


def quarter_of(date: str | Column) -> Column:
    """'YYYY-Qn' of a date."""
    d = col(date)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def half_of(date: str | Column) -> Column:
    """'YYYY-H1' or 'YYYY-H2' of a date."""
    d = col(date)
    return F.concat(F.year(d).cast("string"), F.lit("-H"),
                    F.when(F.month(d) <= 6, F.lit("1")).otherwise(F.lit("2")))


def sha_int(text: str | Column) -> Column:
    """Integer value of the first 8 hex digits of SHA-256 of ``text`` (portable hash)."""
    return F.conv(F.substring(F.sha2(col(text), 256), 1, 8), 16, 10).cast("long")


def tokenize_pan(pan: str | Column) -> Column:
    """Pseudonymous card token: nulls and 'pt_' tokens pass; any other value v becomes
    'pt_' + the first length(v) lower-case hex digits of SHA-256 of its UTF-8 bytes.

    The hash is unkeyed (kept for compatibility with existing tokens) and is not fit
    to protect real card numbers.
    """
    p = col(pan)
    hashed = F.concat(F.lit("pt_"), F.substr(F.sha2(p, 256), F.lit(1), F.char_length(p)))
    return F.when(p.isNull() | p.startswith("pt_"), p).otherwise(hashed)


def card_bin(pan: str | Column) -> Column:
    """The BIN: characters 4-9 of a 'pt_' token, else the first six characters of a raw number."""
    p = col(pan)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p.startswith("pt_"), F.substring(p, 4, 6))
            .otherwise(F.substring(p, 1, 6)))


def exemption_code(code: str | Column) -> Column:
    """Report exemption from a decision's code: lower case, 'trusted_beneficiary' as 'trusted',
    'none' or null as 'sca_applied'."""
    c = F.lower(col(code))
    return (F.when(c.isNull() | (c == "none"), F.lit("sca_applied"))
            .when(c == "trusted_beneficiary", F.lit("trusted"))
            .otherwise(c))


def map_fraud_type(case_type: str | Column) -> Column:
    """Report fraud type of an investigation case type; unmapped types become 'other'."""
    m = F.create_map(*[F.lit(x) for kv in config.CASE_TYPE_TO_FRAUD_TYPE.items() for x in kv])
    return F.coalesce(F.element_at(m, col(case_type)), F.lit("other"))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is zero or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))
