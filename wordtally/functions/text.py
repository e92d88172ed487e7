"""Column expressions for tokens, word lengths, length categories, lines and bytes.

Every function here returns a ``Column`` built from Spark built-ins, so the work
stays inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.  Every
# other character (vertical tab, no-break space, punctuation, ...) is part of a token.
TOKEN_SEPARATOR_PATTERN = "[ \\t\\n\\r\\f]+"

# Line terminators of a text-file line reader: CRLF, a lone CR or a lone LF.
LINE_TERMINATOR_PATTERN = "\\r\\n|\\r|\\n"

# Word-length categories: label, shortest and longest length in UTF-16 code units
# (inclusive; None means no upper bound).
LENGTH_CATEGORIES = (
    ("Short words", 1, 4),
    ("Medium words", 5, 7),
    ("Long words", 8, 10),
    ("Extra-long words", 11, None),
)

# Categories routed to output file 0; every other key goes to output file 1.
FILE_ZERO_CATEGORIES = ("Short words", "Medium words")

_BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binary_text(c: Column | str) -> Column:
    """The text under byte-exact comparison, whatever collation the column carries.

    A column with a case-insensitive collation would otherwise merge ``The`` and
    ``the`` when grouped.
    """
    return F.collate(_col(c), "UTF8_BINARY")


def token_array(c: Column | str) -> Column:
    """Array of the maximal runs of non-separator characters, in order.

    Null text gives null (no tokens after ``explode``); empty or blank text gives
    an empty array.  Nothing is normalised: case and punctuation are kept.
    """
    parts = F.split(binary_text(c), TOKEN_SEPARATOR_PATTERN, -1)
    return F.array_remove(parts, "")


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts 2.

    Spark's ``length`` counts code points; encoding to UTF-16 and halving the byte
    count gives the code-unit count with one vectorised expression.
    """
    return F.shiftright(F.octet_length(F.encode(_col(c), "UTF-16BE")), 1)


def length_category(length: Column | str) -> Column:
    """Category label of a word length; null for a length of 0 or null."""
    length = _col(length)
    expr = None
    for label, low, high in LENGTH_CATEGORIES:
        cond = length >= low if high is None else length.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def output_file_of_category(category: Column | str) -> Column:
    """Output file number of a category: 0 for short and medium words, else 1."""
    return F.when(_col(category).isin(*FILE_ZERO_CATEGORIES), F.lit(0)).otherwise(F.lit(1))


def line_array(c: Column | str) -> Column:
    """Lines of a text the way a text-file line reader delivers them.

    Lines end at LF, CR or CRLF; a final terminator adds no line, an unterminated
    last line is kept, and empty lines in between are kept as ``''``.  Empty text
    gives no lines and null text gives null.
    """
    parts = F.split(_col(c), LINE_TERMINATOR_PATTERN, -1)
    return F.when(
        F.element_at(parts, -1) == F.lit(""), F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def decode_utf8(c: Column | str) -> Column:
    """Decode bytes as UTF-8 the way a text reader does.

    Each maximal ill-formed subsequence becomes one U+FFFD and one byte order mark
    at the very start is dropped.
    """
    text = F.make_valid_utf8(_col(c).cast("string"))
    return F.when(text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(text)


def is_bookkeeping_name(c: Column | str) -> Column:
    """True for names a directory reader skips: those starting with ``_`` or ``.``."""
    name = _col(c)
    return name.startswith("_") | name.startswith(".")
