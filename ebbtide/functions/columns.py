"""Column builders: ``Column -> Column`` expressions used by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.config import Policy

# White space trimmed from both ends of ids, phones, emails and names: every
# Unicode White_Space character plus the ASCII separators U+001C-U+001F, the
# same set Python's str.strip() removes.
TRIMMED_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits with an optional fraction or a
# leading point, optional exponent.  Grouped digits, currency and words fail.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# The same without an exponent, for money text.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Full-width digits typed into phone fields, and their ASCII counterparts.
FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"

# Date text accepted in the ledger: year first, dash or slash separated.
LEDGER_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$|^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"

# Phone text treated as "not filled in" when picking the best phone.
ABSENT_PHONE_TEXT = ("", "nan", "None")

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (tabs, no-break and
    ideographic spaces included).  Spark's one-argument ``trim`` only removes
    ASCII spaces; ``btrim`` with the character set needs no regex."""
    return F.btrim(_col(c), F.lit(TRIMMED_CHARS))


def match_key(c: Column | str) -> Column:
    """Key for case-insensitive exact matching of emails and names: trimmed,
    lower-cased, empty as null.  ``match_key(match_key(x)) == match_key(x)``."""
    return F.nullif(F.lower(trim_ws(c)), F.lit(""))


def lenient_double(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal number (optional exponent)
    gives 0.  ``'12.0'`` is 12, ``'1,234'`` and ``'N/A'`` are 0."""
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), F.coalesce(t.try_cast("double"), F.lit(0.0))).otherwise(F.lit(0.0))


def lenient_count(c: Column | str) -> Column:
    """Text to a count: the whole part of the lenient number."""
    d = lenient_double(c)
    return F.coalesce(F.when(F.isnan(d), F.lit(0.0)).otherwise(d).try_cast("bigint"), F.lit(0).cast("bigint"))


def lenient_money(c: Column | str) -> Column:
    """Text to an amount rounded to cents; unreadable text gives 0.00."""
    t = trim_ws(c)
    exact = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("decimal(38,10)"))
    return F.coalesce(F.round(exact, 2).try_cast(MONEY), F.lit(0).cast(MONEY))


def money_amount(c: Column | str, policy: Policy = Policy()) -> Column:
    """Lifetime-spend text such as ``HK$12,345.60`` to an amount.  Currency
    tokens are removed first; anything that is then not a signed decimal
    (null, ``nan``, ``-``, words) gives 0.  Negative amounts stay negative."""
    t = _col(c)
    for token in policy.currency_tokens:
        t = F.replace(t, F.lit(token), F.lit(""))
    t = trim_ws(t)
    exact = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("decimal(38,10)"))
    return F.coalesce(F.round(exact, 2).try_cast(MONEY), F.lit(0).cast(MONEY))


def phone_present(c: Column | str) -> Column:
    """True when a phone cell is filled in: not null and its trimmed text is
    not empty, ``nan`` or ``None`` (exact case)."""
    c = _col(c)
    return c.isNotNull() & ~trim_ws(c).isin(*ABSENT_PHONE_TEXT)


def best_phone(*cols: Column | str) -> Column:
    """The first filled-in phone cell, trimmed but not validated."""
    return F.coalesce(*[F.when(phone_present(c), trim_ws(c)) for c in cols])


def best_phone_source(names: list[str]) -> Column:
    """Name of the column ``best_phone`` picked, or null."""
    return F.coalesce(*[F.when(phone_present(n), F.lit(n)) for n in names])


def clean_phone(c: Column | str, policy: Policy = Policy()) -> Column:
    """A local phone number: full-width digits to ASCII, every non-digit
    removed, then the last 8 digits if there are at least 8, else null.
    Stays text so leading zeros survive."""
    n = policy.phone_digits
    digits = F.regexp_replace(F.translate(_col(c), FULL_WIDTH_DIGITS, ASCII_DIGITS), "[^0-9]", "")
    return F.when(F.length(digits) >= n, F.substring(digits, -n, n))


def lenient_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` or ``YYYY/MM/DD`` text (one- or two-digit month and day)
    naming a real calendar date; anything else is null."""
    t = trim_ws(c)
    return F.when(t.rlike(LEDGER_DATE), F.try_to_date(F.replace(t, F.lit("/"), F.lit("-")), "yyyy-M-d"))


def batch_label(d: Column | str, policy: Policy = Policy()) -> Column:
    """Batch label of a send date, such as ``03Apr2025_Batch1``."""
    return F.concat(F.date_format(_col(d), "ddMMMyyyy"), F.lit(policy.batch_suffix))


def batch_label_text(day, policy: Policy = Policy()) -> str:
    """The same label for a Python date."""
    return day.strftime("%d%b%Y") + policy.batch_suffix


def intent_tier(event_count: Column | str, key_events: Column | str, policy: Policy = Policy()) -> Column:
    """First rule that holds: A (events >= 40 with a key event), B (>= 20),
    C (>= 5); otherwise null."""
    ec, ke = _col(event_count), _col(key_events)
    return (
        F.when((ec >= policy.tier_a_events) & (ke > 0), F.lit("A"))
        .when(ec >= policy.tier_b_events, F.lit("B"))
        .when(ec >= policy.tier_c_events, F.lit("C"))
    )


def tier_rank(tier: Column | str) -> Column:
    """A=1, B=2, C=3, anything else after them."""
    t = _col(tier)
    return F.when(t == "A", 1).when(t == "B", 2).when(t == "C", 3).otherwise(4)


def value_band(spend: Column | str, policy: Policy = Policy()) -> Column:
    """Value band of a parsed lifetime spend."""
    s = _col(spend)
    return (
        F.when(s >= policy.vip_spend, F.lit("vip"))
        .when(s >= policy.key_spend, F.lit("key"))
        .when(s >= policy.active_spend, F.lit("active"))
        .when(s > 0, F.lit("regular"))
        .otherwise(F.lit("prospect"))
    )


def message_type(band: Column | str, policy: Policy = Policy()) -> Column:
    """Message template of a value band, with a fallback for unknown bands."""
    b = _col(band)
    expr = None
    for code, message in policy.band_messages:
        expr = F.when(b == code, F.lit(message)) if expr is None else expr.when(b == code, F.lit(message))
    return expr.otherwise(F.lit(policy.fallback_message))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as double (time-zone free)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator * 100`` as double, null when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(100.0)


def fixed_one_decimal(x: Column | str) -> Column:
    """A non-negative double as text with one decimal, rounding its exact
    binary value half to even (6.25 gives ``6.2``, 0.05 gives ``0.1``).

    The candidate is ``k / 10`` with the tie at ``(2k + 1) / 20``.  ``20 x`` is
    formed exactly as the sum of two doubles with Dekker's split, so the sign
    of ``20 x - (2k + 1)`` is exact and decides the rounding.
    """
    x = _col(x).cast("double")
    k = F.floor(x.cast("decimal(38,18)") * 10).cast("bigint")
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    diff = (hi * F.lit(20.0) - (k * 2 + 1).cast("double")) + lo * F.lit(20.0)
    rounded = (
        F.when(diff > 0, k + 1)
        .when(diff < 0, k)
        .otherwise(F.when(k % 2 == 0, k).otherwise(k + 1))
    )
    text = F.concat(F.floor(rounded / 10).cast("string"), F.lit("."), (rounded % 10).cast("string"))
    return F.when(x.isNull() | F.isnan(x), F.lit(None)).otherwise(text)


def money_text(amount: Column | str, currency: str = "HK$") -> Column:
    """Currency text with thousands grouping and cents: ``HK$1,234.50``."""
    return F.concat(F.lit(currency), F.format_number(_col(amount).cast(MONEY), 2))


def lag_label(days: Column | str) -> Column:
    """``same day`` for 0, otherwise ``+n days``."""
    d = _col(days)
    return F.when(d == 0, F.lit("same day")).otherwise(F.concat(F.lit("+"), d.cast("string"), F.lit(" days")))


def evaluate_once(df: DataFrame, keep: list[str], computed: list[Column]) -> DataFrame:
    """Select ``keep`` plus the ``computed`` (aliased) columns, evaluating the
    computed expressions exactly once per row.

    Catalyst pushes filters below projections by substituting each column's
    defining expression into the filter, so a costly expression (a CSV parse,
    a regex cleanup) used by several later filters would run once per use.
    Values produced by a generator (``inline`` of a one-element array) are not
    substituted, so they are computed once and later filters read them.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*computed))))
