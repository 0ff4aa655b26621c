"""Split CSV text into records and fields according to RFC 4180.

Spark's CSV reader applies one column order to all files and cannot distinguish a record with extra fields from one with
a trailing empty field. Uploads need both resolved per file, so they are parsed with these expressions. All quantifiers
are possessive, so matching runs in linear time without growing the stack, regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"(?!\r?(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_TERMINATED_FIELD = rf"((?:{_QUOTED})?+[^,]*+),"


def split_records(text: Column) -> Column:
    """Split text into records, skipping empty lines. A line break inside quotes does not end a record."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, unquoting them but otherwise leaving them unchanged."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_TERMINATED_FIELD), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def count_fields(record: Column) -> Column:
    """Count the fields that `split_fields` would return, without building the array."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    field_count = F.regexp_count(F.concat(record, F.lit(",")), F.lit(_TERMINATED_FIELD))
    return F.when(record.contains('"'), field_count).otherwise(comma_count + 1)


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def strip_byte_order_mark(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def opens_or_closes_quotes(line: Column) -> Column:
    """Check whether the line opens or closes a multiline quoted field. A lone quote mid-field is treated as literal."""
    is_unbalanced = F.regexp_count(line, F.lit('"')) % 2 == 1
    return line.contains('"') & is_unbalanced & line.rlike(r'(?:\A|,)"|"(?:,|\r?\z)')
