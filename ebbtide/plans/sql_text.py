"""DuckDB expression fragments used to state query results in plain SQL.

The SQL constants beside each plan module describe what its queries return,
independently of the Spark code, and the test suite compares the two.  These
helpers spell out the cleaning rules once in DuckDB syntax.
"""

from __future__ import annotations

# White space removed at both ends (RE2 classes: ASCII space characters,
# vertical tab, Unicode separators, NEL, U+001C-U+001F).
_WS = r"[\s\x0b\p{Z}\x{85}\x{1c}-\x{1f}]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_DATE = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"
# A CSV field: quoted (doubled quotes inside) or unquoted.
_CSV_FIELD = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def key(x: str) -> str:
    return f"nullif(lower({trim(x)}), '')"


def phone(x: str) -> str:
    digits = f"regexp_replace(translate({x}, '０１２３４５６７８９', '0123456789'), '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({digits}) >= 8 THEN right({digits}, 8) END)"


def present(x: str) -> str:
    return f"({x} IS NOT NULL AND {trim(x)} NOT IN ('', 'nan', 'None'))"


def best_phone(*cols: str) -> str:
    return "COALESCE(" + ", ".join(f"CASE WHEN {present(c)} THEN {trim(c)} END" for c in cols) + ")"


def ledger_date(x: str) -> str:
    t = trim(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_DATE}') "
        f"THEN CAST(try_strptime(replace({t}, '/', '-'), '%Y-%m-%d') AS DATE) END)"
    )


def lenient_double(x: str) -> str:
    t = trim(x)
    return f"COALESCE(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END, 0.0)"


def lenient_count(x: str) -> str:
    return f"CAST(trunc({lenient_double(x)}) AS BIGINT)"


def lenient_money(x: str) -> str:
    t = trim(x)
    return (
        f"COALESCE(CASE WHEN regexp_full_match({t}, '{_NUMBER}') "
        f"THEN CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2)))"
    )


def spend(x: str) -> str:
    t = trim(f"replace(replace(replace({x}, 'HK$', ''), ',', ''), '$', '')")
    return (
        f"COALESCE(CASE WHEN regexp_full_match({t}, '{_DECIMAL}') "
        f"THEN CAST(round(TRY_CAST({t} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END, CAST(0 AS DECIMAL(18,2)))"
    )


def band(amount: str) -> str:
    return (
        f"(CASE WHEN {amount} >= 100000 THEN 'vip' WHEN {amount} >= 50000 THEN 'key' "
        f"WHEN {amount} >= 10000 THEN 'active' WHEN {amount} > 0 THEN 'regular' ELSE 'prospect' END)"
    )


def message(band_expr: str) -> str:
    return (
        f"(CASE WHEN {band_expr} IN ('vip', 'key') THEN 'vip_care_exclusive_offer' "
        f"WHEN {band_expr} = 'active' THEN 'new_arrivals_repurchase_offer' "
        f"WHEN {band_expr} = 'regular' THEN 'recommendation_free_shipping' "
        f"ELSE 'brand_intro_first_order_code' END)"
    )


def tier(events: str, key_events: str) -> str:
    return (
        f"(CASE WHEN {events} >= 40 AND {key_events} > 0 THEN 'A' WHEN {events} >= 20 THEN 'B' "
        f"WHEN {events} >= 5 THEN 'C' END)"
    )


def csv_fields(line: str) -> str:
    """List of unquoted CSV fields of a line; empty fields are null."""
    raw = f"regexp_extract_all({line}, '{_CSV_FIELD}', 1)"
    unquote = (
        "CASE WHEN f LIKE '\"%' THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END"
    )
    return f"list_transform({raw}, lambda f: nullif({unquote}, ''))"
