"""Column expressions shared by every operator."""

from wordtally.functions.text import (
    FILE_ZERO_CATEGORIES,
    LENGTH_CATEGORIES,
    LINE_TERMINATOR_PATTERN,
    TOKEN_SEPARATOR_PATTERN,
    binary_text,
    decode_utf8,
    is_bookkeeping_name,
    length_category,
    line_array,
    output_file_of_category,
    token_array,
    utf16_length,
)

__all__ = [
    "FILE_ZERO_CATEGORIES",
    "LENGTH_CATEGORIES",
    "LINE_TERMINATOR_PATTERN",
    "TOKEN_SEPARATOR_PATTERN",
    "binary_text",
    "decode_utf8",
    "is_bookkeeping_name",
    "length_category",
    "line_array",
    "output_file_of_category",
    "token_array",
    "utf16_length",
]
