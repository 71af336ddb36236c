"""DuckDB SQL fragments that state, independently of Spark, what the cleaning rules compute.

They are used to write reference SQL for the jobs: each job's module keeps a
``*_SQL`` constant over views named after the tables, and the tests compare
the Spark job with it.
"""

from __future__ import annotations

_ISO = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?"
_US = r"\d{2}/\d{2}/\d{4} \d{2}:\d{2}"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def instant(x: str) -> str:
    """Text time to a naive UTC timestamp, or NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_ISO}') THEN "
        f"TRY_CAST(CASE WHEN regexp_matches({x}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {x} ELSE {x} || 'Z' END "
        f"AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"WHEN regexp_full_match({x}, '{_US}') THEN TRY_STRPTIME({x}, '%m/%d/%Y %H:%M') END)"
    )


def calendar_date(x: str) -> str:
    """yyyy-MM-dd or M/d/yyyy text naming a real date, else NULL."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN TRY_CAST({x} AS DATE) "
        f"WHEN regexp_full_match({x}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN "
        f"TRY_CAST(TRY_STRPTIME({x}, '%m/%d/%Y') AS DATE) END)"
    )


def title(x: str) -> str:
    """Each run of cased letters capitalised, everything else kept; NULL stays NULL."""
    from ledgerlint.functions.text import MULTI_LETTER_TITLE_CASE

    special = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in MULTI_LETTER_TITLE_CASE.items())
    return (
        f"(CASE WHEN {x} IS NOT NULL THEN array_to_string(list_transform("
        f"regexp_extract_all({x}, '[{_CASED}]+|[^{_CASED}]+'), "
        f"lambda r: CASE WHEN regexp_matches(r, '^[{_CASED}]') "
        f"THEN (CASE r[1] {special} ELSE upper(r[1]) END) || lower(r[2:]) ELSE r END), '') END)"
    )


def whole_number(x: str) -> str:
    """First run of ASCII digits as BIGINT, else NULL."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '([0-9]+)', 1), '') AS BIGINT)"


def latest_member() -> str:
    return "(SELECT * FROM user_logs QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC) = 1)"


def latest_log() -> str:
    return (
        f"(SELECT *, {instant('created_at')} AS created_ts FROM user_referral_logs "
        f"QUALIFY row_number() OVER (PARTITION BY user_referral_id "
        f"ORDER BY {instant('created_at')} DESC NULLS FIRST, id DESC) = 1)"
    )


def latest_lead() -> str:
    return (
        f"(SELECT *, {instant('created_at')} AS created_ts FROM lead_logs "
        f"QUALIFY row_number() OVER (PARTITION BY lead_id "
        f"ORDER BY {instant('created_at')} DESC NULLS FIRST, id DESC) = 1)"
    )


def statuses() -> str:
    return f"(SELECT id, {title('description')} AS referral_status FROM user_referral_statuses)"


def rewards() -> str:
    return f"(SELECT id, reward_value, {whole_number('reward_value')} AS num_reward_days FROM referral_rewards)"


def grants() -> str:
    return (
        "(SELECT user_referral_id, bool_or(coalesce(is_reward_granted, false)) AS is_reward_granted_any, "
        f"min(CASE WHEN is_reward_granted THEN {instant('created_at')} END) AS reward_granted_at "
        "FROM user_referral_logs GROUP BY user_referral_id)"
    )


_OFFSET = r"[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00"


def zone_names() -> str:
    """VALUES list of (lower-case key, canonical name) for every usable IANA zone."""
    from ledgerlint.functions.zones import ZONE_ALIASES, iana_zone_names

    names = {n: n for n in iana_zone_names()} | ZONE_ALIASES
    rows = ", ".join(f"('{n.lower()}', '{c}')" for n, c in names.items())
    return f"(SELECT * FROM (VALUES {rows}) AS z(zone_key, zone_name))"


def wall_clock(ts: str, zone: str, canonical: str) -> str:
    """Wall-clock time of naive UTC ``ts`` in ``zone``: an offset as such, a known name, else UTC."""
    minutes = (
        f"(CASE WHEN {zone}[1] = '-' THEN -1 ELSE 1 END) * "
        f"(CAST({zone}[2:3] AS INTEGER) * 60 + CAST({zone}[5:6] AS INTEGER))"
    )
    return (
        f"(CASE WHEN {ts} IS NULL THEN NULL "
        f"WHEN regexp_full_match(coalesce({zone}, ''), '{_OFFSET}') THEN {ts} + to_minutes({minutes}) "
        f"ELSE timezone(coalesce({canonical}, 'UTC'), {ts} AT TIME ZONE 'UTC') END)"
    )
