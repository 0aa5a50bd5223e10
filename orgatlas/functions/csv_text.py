"""Split CSV documents stored in a column into lines and fields.

`from_csv` parses a single record with a fixed schema and silently repairs malformed quoting.
These documents have their own header and any number of records, and truncated downloads must
be detected, so they are parsed with two regular expressions instead. All quantifiers are
possessive, so matching takes linear time and constant stack space for any document size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgatlas.functions.text import MISSING_TOKENS


@dataclass(frozen=True)
class Dialect:
    """CSV format options: character encoding, field separator and missing-value tokens."""

    encoding: str = "UTF-8"
    separator: str = ";"
    missing: Sequence[str] = MISSING_TOKENS

    def __post_init__(self):
        _escape_separator(self.separator)
        if self.newline.strip(b"\0") != b"\n":
            raise ValueError(
                f"cannot split files in {self.encoding}; name a byte order, if any"
            )

    @property
    def newline(self) -> bytes:
        """The bytes of a line feed in this encoding."""
        return "\n".encode(self.encoding)


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"not a usable field separator: {separator!r}")
    return re.escape(separator)


def split_csv_lines(document: Column | str, separator: str = ";") -> Column:
    """Split a CSV document into lines without terminators, preserving quoted line breaks.

    A leading byte-order mark and empty lines are skipped. On a syntax error, the rest of the
    document becomes a trailing empty element, which `is_valid_csv` checks for.
    """
    sep = _escape_separator(separator)
    field = rf'(?:(?:"[^"]*+")++|[^"{sep}\r\n]*+)'
    # Unquoted lines and runs of simple quoted fields are fast paths for the same grammar.
    line = rf'(?=[^\r\n])([^"\r\n]++|(?:"[^"]*+"{sep})*+{field}(?:{sep}{field})*+)'
    pattern = rf"(?s)(?:\A\x{{FEFF}})?+(?:\r?\n)*+{line}(?:(?:\r?\n)++|\z)|.++"
    return F.regexp_extract_all(document, F.lit(pattern), 1)


def is_valid_csv(lines: Column | str) -> Column:
    """Return whether `split_csv_lines` found a header and no syntax errors. Never null."""
    return F.coalesce(F.try_element_at(lines, F.lit(-1)) != "", F.lit(False))


def split_csv_fields(line: Column, separator: str = ";") -> Column:
    """Split a well-formed line into fields. Outer quotes are stripped; inner ones stay doubled."""
    sep = _escape_separator(separator)
    pattern = rf'"?+((?<=")[^"]*+(?:""[^"]*+)*+|[^{sep}]*+)"?+{sep}'
    return F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(pattern), 1)


def unescape_quotes(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_csv_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))
