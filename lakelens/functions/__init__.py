"""Column expressions shared by the analyses: lenient number and date parsing,
JSON text cells, and safe arithmetic. All are built-in Spark expressions, so they
stay inside whole-stage code generation and behave the same with ANSI mode on or off."""

from lakelens.functions.parsing import (
    NUMBER_TEXT,
    from_json_typed,
    integer_text,
    is_blank,
    json_text,
    parse_json_array,
    parse_number,
    safe_divide,
    strict_date,
    truncate_whole,
)

__all__ = [
    "NUMBER_TEXT",
    "from_json_typed",
    "integer_text",
    "is_blank",
    "json_text",
    "parse_json_array",
    "parse_number",
    "safe_divide",
    "strict_date",
    "truncate_whole",
]
