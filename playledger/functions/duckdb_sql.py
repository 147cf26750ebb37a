"""DuckDB equivalents of the column expressions shared by the reports' SQL queries."""


def draw(salt: str, key: str, n: int | str) -> str:
    """Return the DuckDB SQL for `hash_random_int` with the default seed."""
    return f"(('0x' || left(md5('42|{salt}|' || {key}), 8))::BIGINT % {n})"


def round_to_second_sql(timestamp: str) -> str:
    """Return the DuckDB SQL for `round_to_second`."""
    return f"date_trunc('second', {timestamp} + INTERVAL 500 MILLISECOND)"


SEARCH_TERM = r"""
    coalesce(trim(regexp_replace(lower(search_query), '[ \t\r\n]+', ' ', 'g'), ' '), '')"""
