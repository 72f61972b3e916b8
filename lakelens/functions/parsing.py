"""Lenient parsing of text cells into typed values.

Exports keep numbers and dates as text, sometimes badly formed. These helpers
return NULL for anything that does not read cleanly instead of failing the job,
and they avoid expressions whose result depends on ANSI mode (plain casts,
``to_date`` and ``/`` throw under ANSI on bad input)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or scientific-notation number, optionally signed, with surrounding
# ASCII whitespace allowed. Group 1 is the number itself. "NaN", "Infinity", hex and
# Java suffixes such as "1.5d" are deliberately not numbers here.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"

# A plain optionally signed digit string, as an integer column reader accepts it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# Dates are read strictly as four-digit year, two-digit month and day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Text -> DOUBLE: trimmed decimal or scientific notation, else NULL."""
    c = _col(c)
    return F.regexp_extract(c, NUMBER_TEXT, 1).try_cast(T.DoubleType())


def integer_text(c: str | Column) -> Column:
    """True when the text is a plain optionally signed digit string."""
    return _col(c).rlike(INTEGER_TEXT)


def is_blank(c: str | Column) -> Column:
    """True when the text is NULL or only whitespace."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def truncate_whole(c: str | Column) -> Column:
    """Truncate a DOUBLE toward zero, keeping it a DOUBLE (NULL stays NULL)."""
    c = _col(c)
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c)).cast(T.DoubleType())


def strict_date(c: str | Column) -> Column:
    """Text -> DATE, read strictly as yyyy-MM-dd; blank, impossible or other
    formats give NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def _string_fields(dtype: T.DataType) -> set[str]:
    if isinstance(dtype, T.StructType):
        names = set()
        for f in dtype.fields:
            if isinstance(f.dataType, T.StringType):
                names.add(f.name)
            names |= _string_fields(f.dataType)
        return names
    if isinstance(dtype, T.ArrayType):
        return _string_fields(dtype.elementType)
    return set()


def _as_variant_text(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StringType):
        return T.VariantType()
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_variant_text(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_variant_text(dtype.elementType))
    return dtype


def _variant_text_back(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return json_text(value)
    if isinstance(dtype, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[
            _variant_text_back(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda x: _variant_text_back(x, dtype.elementType))
    return value


def is_json(c: str | Column) -> Column:
    """True when the whole text is one JSON value. The parser would otherwise stop
    after the first value; inside an array, any text behind it is an error."""
    c = _col(c)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    wrapped = F.from_json(F.concat(F.lit("["), c, F.lit(",null]")), "array<string>", strict)
    return F.coalesce(F.size(wrapped) == 2, F.lit(False))


def from_json_typed(c: str | Column, schema: T.DataType) -> Column:
    """``from_json`` where a STRING field whose JSON value is not a string
    (a number, boolean, object or array) is NULL, as for every other type.

    A JSON parser renders such a value as its text. Texts in which some string
    field's key is followed by a value that is neither a string nor null are
    therefore parsed a second way, with those fields read as VARIANT so their
    JSON type can be checked; all other texts take the plain parse. The test
    is a regular expression over the text, and a false match only costs the
    second parse, never a wrong value."""
    c = _col(c)
    plain = F.when(is_json(c), F.from_json(c, schema))
    names = _string_fields(schema)
    if not names:
        return plain
    pattern = r'"(?:' + "|".join(re.escape(n) for n in sorted(names)) + r')"\s*:\s*[^"\sn]'
    typed = _variant_text_back(F.from_json(c, _as_variant_text(schema)), schema)
    return F.when(c.rlike(pattern), F.when(is_json(c), typed)).otherwise(plain)


def _one_by_one(elements: Column, element: T.StructType) -> Column:
    """Array elements given as text, each read on its own; one that is not an
    object is NULL."""
    return F.transform(elements, lambda x: F.when(x.rlike(r"^\{"), from_json_typed(x, element)))


def parse_json_array(c: str | Column, element: T.StructType) -> Column:
    """JSON text -> ARRAY<element>. A JSON array gives its elements in order, a
    lone object gives a one-element array, NULL or text that does not parse gives
    NULL. Fields are read by name; missing or wrong-typed ones are NULL, and so
    are elements that are not objects."""
    c = _col(c)
    texts = F.when(is_json(c), F.from_json(c, T.ArrayType(T.StringType())))
    return F.coalesce(from_json_typed(c, T.ArrayType(element)), _one_by_one(texts, element))


def parse_json_field(c: str | Column, field: str, element: T.StructType) -> Column:
    """The array in one field of a JSON object, read like :func:`parse_json_array`.
    The parser gives up a whole array for one element that is not an object; only
    such arrays are read a second time, element by element."""
    c = _col(c)

    def holding(item: T.DataType) -> T.StructType:
        return T.StructType([T.StructField(field, T.ArrayType(item))])

    texts = F.when(is_json(c), F.from_json(c, holding(T.StringType())))[field]
    return F.coalesce(from_json_typed(c, holding(element))[field], _one_by_one(texts, element))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """Floating division that gives NULL for a zero or NULL divisor."""
    return F.try_divide(_col(a).cast(T.DoubleType()), _col(b).cast(T.DoubleType()))


def json_text(v: str | Column) -> Column:
    """A VARIANT parsed from JSON -> its text when the JSON value is a string,
    NULL for any other JSON type (number, boolean, object, array, null)."""
    v = _col(v)
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))
