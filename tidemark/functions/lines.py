"""Decoding and line parsing of date/value series payloads.

A payload is one CSV file: a header line, then ``date,value`` lines. Lines end
at LF or CRLF (a lone CR is part of the line); a final line ending makes no
empty line. Everything here is a built-in expression evaluated on executors,
so a payload is never split or shipped to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
HEADER_DATE_NAMES = ("DATE", "observation_date")
VALUE_TYPE = "decimal(18,3)"


def strip_bom(content: Column) -> Column:
    """Drop one leading UTF-8 byte order mark from a binary payload."""
    has_bom = F.hex(content.substr(1, 3)) == F.lit("EFBBBF")
    return F.when(has_bom, content.substr(F.lit(4), F.length(content))).otherwise(content)


def decode_utf8(content: Column) -> Column:
    """Text of a binary payload; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def is_utf8(content: Column) -> Column:
    return F.is_valid_utf8(content.cast("string"))


def split_lines(text: Column) -> Column:
    """Lines of a text without their LF or CRLF endings.

    Splitting at ``\r?\n`` removes exactly one ending per line; a lone CR
    stays in its line. The empty piece after a final line ending is not a
    line; empty lines elsewhere are kept so that positions stay true.
    """
    pieces = F.split(text, "\r?\n", -1)
    return F.when(F.element_at(pieces, -1) == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)


def parse_date(field: Column) -> Column:
    """A ``yyyy-MM-dd`` calendar date, else null."""
    return F.when(field.rlike(DATE_PATTERN), F.try_to_date(field, "yyyy-MM-dd"))


def parse_value(field: Column) -> Column:
    """A decimal number rounded half up to 3 places, else null ('.' and '' included)."""
    return F.when(field.rlike(NUMBER_PATTERN), field.try_cast(VALUE_TYPE))


def parse_line(line: Column) -> dict[str, Column]:
    """``obs_date``, ``value`` and ``corrupt_record`` of one data line.

    A line is corrupt when it has other than two comma-separated fields or a
    non-empty field does not parse; ``1960-02-01,.`` is corrupt, while
    ``1960-03-01,`` is a missing value.
    """
    fields = F.split(line, ",", -1)
    first = F.element_at(fields, 1)
    second = F.get(fields, 1)
    obs_date = parse_date(first)
    value = parse_value(second)
    corrupt = ((F.size(fields) != 2)
               | ((first != "") & obs_date.isNull())
               | (second.isNotNull() & (second != "") & value.isNull()))
    return {"obs_date": obs_date, "value": value, "corrupt_record": F.when(corrupt, line)}


def payload_text_lines(content: Column) -> Column:
    """Lines of a payload after one leading byte order mark is dropped."""
    return split_lines(decode_utf8(strip_bom(content)))


# Counts well-formed data lines in a whole payload text at once: with UNIX_LINES only LF ends a
# line, and a line must be followed by CRLF, LF or the end of the text (a lone CR is not an end).
GOOD_LINES_PATTERN = (r"(?md)^\d{4}-\d{2}-\d{2},(?:\.|[+-]?(?:\d+\.?\d*|\.\d+))?"
                      r"(?:\r(?=\n)|(?=\n)|\z)")
# The leading date of every line that starts with one.
LINE_DATES_PATTERN = r"(?md)^(\d{4}-\d{2}-\d{2}),"


def validation_reason(content: Column, payload_lines: Column) -> tuple[Column, Column]:
    """First failed well-formedness rule of a payload (null when valid) and its data line count.

    ``payload_lines`` is :func:`payload_text_lines` of ``content``, passed as
    an already computed column. Rules, in order: ``empty``, ``not_utf8``,
    ``bad_header``, ``no_rows``, ``bad_line``, ``dates_not_increasing``.
    The line rules are evaluated on the whole text with one regular
    expression count and one extraction, so no per-line function runs.
    """
    body = strip_bom(content)
    text = decode_utf8(body)
    n_rows = F.greatest(F.size(payload_lines) - 1, F.lit(0))
    header = F.split(F.try_element_at(payload_lines, F.lit(1)), ",", -1)
    header_ok = (F.size(header) == 2) & F.element_at(header, 1).isin(*HEADER_DATE_NAMES)
    good_lines = F.regexp_count(text, F.lit(GOOD_LINES_PATTERN))
    date_texts = F.regexp_extract_all(text, F.lit(LINE_DATES_PATTERN), F.lit(1))
    # Calendar-invalid dates (such as 2021-02-30) become null when cast.
    bad_date = F.size(F.array_compact(date_texts.try_cast("array<date>"))) < F.size(date_texts)
    # yyyy-MM-dd texts sort like their dates, so increasing dates equal their sorted distinct values.
    not_increasing = F.sort_array(F.array_distinct(date_texts)) != date_texts
    reason = (F.when(F.length(body) == 0, F.lit("empty"))
              .when(~is_utf8(body), F.lit("not_utf8"))
              .when(~header_ok, F.lit("bad_header"))
              .when(n_rows == 0, F.lit("no_rows"))
              .when((good_lines < n_rows) | bad_date, F.lit("bad_line"))
              .when(not_increasing, F.lit("dates_not_increasing")))
    return reason, n_rows.cast("long")


def normalized_content(content: Column) -> Column:
    """Payload bytes with one BOM dropped, CRLF turned into LF and one final LF dropped.

    The replacement works on bytes, so invalid UTF-8 is kept as it was.
    """
    body = F.replace(strip_bom(content).cast("string"), F.lit("\r\n"), F.lit("\n")).cast("binary")
    ends_lf = F.hex(F.substring(body, -1, 1)) == F.lit("0A")
    return F.when(ends_lf, body.substr(F.lit(1), F.length(body) - 1)).otherwise(body)
