"""Strict RFC 4180 parsing of a column of CSV records.

Spark's built-in parser tolerates stray and unclosed quotes, so it cannot distinguish malformed lines
from valid ones. These expressions accept exactly the RFC's grammar.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _escape_regex_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"


@dataclass(frozen=True)
class CsvDialect:
    """CSV delimiter, quoting and null-handling options.

    If ``null_value`` is unset, all empty fields are null. Otherwise, that value and unquoted empty fields
    are null, while a quoted empty field is the empty string. If set, ``empty_value`` replaces quoted empty fields.
    """

    sep: str = ","
    quote: str = '"'
    null_value: str = ""
    empty_value: str | None = None

    def __post_init__(self) -> None:
        if len(self.sep) != 1 or len(self.quote) != 1 or self.sep == self.quote:
            raise ValueError("sep and quote must be two different single characters")

    def split(self, text: Column) -> Column:
        """Split ``text`` into raw fields, preserving quotes. Return null unless it is a single valid record."""
        sep = _escape_regex_char(self.sep)
        quote = _escape_regex_char(self.quote)
        # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
        field_pattern = rf"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}|[^{quote}{sep}\r\n]*+)"
        fields = F.regexp_extract_all(
            F.concat(text, F.lit(self.sep)), F.lit(f"({field_pattern}){sep}"), 1
        )
        is_plain = ~(
            text.contains(self.quote) | text.contains("\n") | text.contains("\r")
        )
        return F.when(is_plain, F.split(text, sep)).when(
            text.rlike(rf"\A{field_pattern}(?:{sep}{field_pattern})*+\z"), fields
        )

    def unquote(self, field: Column) -> Column:
        """Strip enclosing quotes and unescape doubled quotes in a raw field from ``split``."""
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit(self.quote * 2), F.lit(self.quote))
        return F.when(field.startswith(self.quote), unescaped).otherwise(field)

    def value(self, field: Column) -> Column:
        """Unquote a raw field from ``split``, applying the ``null_value`` and ``empty_value`` rules."""
        quoted_null = (
            self.quote
            + self.null_value.replace(self.quote, self.quote * 2)
            + self.quote
        )
        text = F.when(
            ~field.isin("", self.null_value, quoted_null), self.unquote(field)
        )
        return (
            text
            if self.empty_value is None
            else F.when(field == self.quote * 2, self.empty_value).otherwise(text)
        )

    def names(self, header: Column) -> Column:
        """Parse column names from a header line. Return null unless it is a single valid record."""
        return F.transform(self.split(header), lambda field: self.unquote(field))
