"""Parsing, type validation and casting of CSV fields.

A plain cast is too lenient for validating source files. It accepts ``2024`` as a timestamp, ``NaN`` as a
number and ``t`` as true, so values must match the expected format before they are cast.
"""

from __future__ import annotations

from mixlake.functions.literals import literal

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "double": _NUMBER_PATTERN,
    "timestamp_ntz": r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]",
    "boolean": r"Y|N|true|false",
}

# Matches a field and its trailing comma. The field is either quoted (with inner quotes doubled) or unquoted.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def is_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text``, including any trailing newline, matches ``pattern``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"


def safe_cast(text: str, sql_type: str) -> str:
    """Cast ``text`` to ``sql_type``, returning null if invalid. Extra decimals round half away from zero."""
    if sql_type == "string":
        return text
    is_valid = is_full_match(text, _TYPE_PATTERNS[sql_type.partition("(")[0]])
    value = f"try_cast({text} AS {sql_type})"
    if sql_type == "double":
        is_valid += f" AND abs({value}) < double('Infinity')"
    return f"if({is_valid}, {value}, NULL)"


def is_malformed(text: str, sql_type: str) -> str:
    """Check whether ``text`` is non-null and invalid for ``sql_type``."""
    return f"({text} IS NOT NULL AND {safe_cast(text, sql_type)} IS NULL)"


def split_csv_record(line: str) -> str:
    """Split a CSV record with any number of fields into an array of unquoted values."""
    fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(_CSV_FIELD_PATTERN)}, 1)"
    )
    unescaped = """replace(substring(field, 2, length(field) - 2), '""', '"')"""
    unquoted = (
        f"""transform({fields}, field -> if(field LIKE '"%"', {unescaped}, field))"""
    )
    return f"""if(contains({line}, '"'), {unquoted}, split({line}, ','))"""
