"""Normalization and encoding repair for artist and song names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tunelake.functions.latin1 import character_codes

# Matches one segment: a run without backslashes, or a Python string escape sequence.
_SEGMENT_PATTERN = r"(?s)[^\\]++|\\(?:x\p{XDigit}{2}|u\p{XDigit}{4}|U\p{XDigit}{8}|[0-7]{1,3}|N\{[A-Za-z0-9 -]++\}|.?)"

# Look up a named escape's byte value by its index in the list of names. Unknown names return -1.
_CHARACTER_CODES = character_codes()
_NAMED_BYTE_SQL = f"""int(split_part(
    '-1,{",".join(map(str, _CHARACTER_CODES.values()))}', ',',
    find_in_set(upper(btrim(substr(piece, 3), '{{}}')), '{",".join(_CHARACTER_CODES)}') + 1
))"""

# Decode a numeric or named escape to a byte. Invalid escapes return null or a value outside 0..255.
_ESCAPED_BYTE_SQL = f"""CASE
    WHEN substr(piece, 2, 1) = 'N' THEN {_NAMED_BYTE_SQL}
    WHEN substr(piece, 2, 1) <= '7' THEN bigint(conv(substr(piece, 2), 8, 10))
    ELSE bigint(conv(substr(piece, 3), 16, 10))
END"""

# Hex-encode a segment. An invalid escape yields '?', which makes unhex return null for the whole string.
_SEGMENT_TO_HEX_SQL = rf"""CASE
    WHEN NOT startswith(piece, chr(92)) THEN hex(encode(piece, 'ISO-8859-1'))
    WHEN substr(piece, 2) IN ('', 'x', 'u', 'U', 'N') THEN '?'
    WHEN length(piece) > 2 OR substr(piece, 2) BETWEEN '0' AND '7'
        THEN transform(array({_ESCAPED_BYTE_SQL}), code -> if(code >= 0 AND code < 256, lpad(hex(code), 2, '0'), '?'))[0]
    ELSE CASE substr(piece, 2)
        WHEN 'a' THEN '07' WHEN 'b' THEN '08' WHEN 't' THEN '09' WHEN 'n' THEN '0A' WHEN 'v' THEN '0B'
        WHEN 'f' THEN '0C' WHEN 'r' THEN '0D' WHEN '"' THEN '22' WHEN chr(39) THEN '27' WHEN chr(92) THEN '5C'
        WHEN chr(10) THEN '' ELSE hex(encode(piece, 'ISO-8859-1'))
    END
END"""


def clean_name(name: Column | str) -> Column:
    """Remove double quotes and backslashes, which are inconsistent between player events and the catalog."""
    return F.replace(F.replace(name, F.lit('"')), F.lit("\\"))


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and trim leading and trailing spaces."""
    return F.lower(F.trim(name))


def repair_text(column: str) -> Column:
    r"""Decode backslash escapes and repair mojibake caused by reading UTF-8 as Latin-1.

    For example, 'Br\xc3\xa9l' and 'BrÃ©l' both become 'Brél'.

    Each character or escape is treated as one byte, and the bytes are decoded as UTF-8. If that fails,
    the string is returned unchanged. Only built-in functions are used, so ingestion needs no Python
    workers, and only strings containing a backslash are split into segments.
    """
    segments_sql = f"regexp_extract_all(`{column}`, r'{_SEGMENT_PATTERN}', 0)"
    bytes_sql = rf"""CASE
        WHEN octet_length(`{column}`) = length(`{column}`) AND NOT contains(`{column}`, chr(92)) THEN NULL
        WHEN `{column}` RLIKE r'[^\x00-\xff]' THEN NULL
        WHEN NOT contains(`{column}`, chr(92)) THEN encode(`{column}`, 'ISO-8859-1')
        ELSE unhex(array_join(transform({segments_sql}, piece -> {_SEGMENT_TO_HEX_SQL}), ''))
    END"""
    return F.expr(f"coalesce(try_validate_utf8(string({bytes_sql})), `{column}`)")
