"""Column functions for raw JSON lines: strict validity, decoding and scalar coercion.

All of them are Spark SQL expressions evaluated in the JVM; none calls Python.

Decoding reads every declared field as text with one ``from_json`` pass.  A
text field then captures objects and arrays as compact JSON and scalars as
their literal text, which is what the coercion rules work on:

* ``int``   an integer, a string of digits with an optional sign, or a number
            with a zero fraction such as ``2019.0``;
* ``float`` any number, or a string holding a decimal number;
* ``bool``  ``true``/``false`` or the strings ``"true"``/``"false"``;
* ``str``   the value as text; ``json`` the value as JSON text.

Only the rare values that the text alone cannot settle (a fractional-looking
int, a json field that holds a bare string) look at the record a second time
through ``parse_json``; ``CASE`` evaluates that branch only for those rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

# Name of the decoder's column that receives the text of a line that fails to parse.
MALFORMED_FIELD = "_malformed_record_text"

# Strict JSON for the decoder: no single quotes, no NaN/Infinity, no raw control
# characters, no comments, no leading zeros; a broken line fills MALFORMED_FIELD.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED_FIELD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# Decimal number text as a JSON number writes it.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A string holding an integer: optional sign, digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A string holding a decimal number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The per-record size cap: 10 MiB of UTF-8 text, line break excluded.
MAX_RECORD_BYTES = 10 * 1024 * 1024


def _field_path(field: str) -> str:
    return "$['" + field.replace("'", "\\'") + "']"


def single_object_shape(line: Column) -> Column:
    """True when the text is one JSON value with nothing after it and starts with ``{``.

    The tokenizer behind ``json_array_length`` stops at the end of the first
    value, so the line is wrapped twice: ``[line]`` must hold exactly one
    element and ``[line,1]`` exactly two.  Trailing text, a second object or
    a stray bracket changes one of the two counts.  Together with the strict
    decoder (see :func:`decode_struct`) this is an exact test for "one JSON
    object", leading and trailing white space allowed.
    """
    one = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    two = F.json_array_length(F.concat(F.lit("["), line, F.lit(",1]")))
    first = F.substring(line, 1, 1)
    opens_object = F.when(first == "{", F.lit(True)).otherwise(
        first.isin(" ", "\t", "\r", "\n") & F.ltrim(line, F.lit(" \t\r\n")).startswith("{")
    )
    return (
        line.isNotNull()
        & opens_object
        & F.coalesce(one == 1, F.lit(False))
        & F.coalesce(two == 2, F.lit(False))
    )


def decode_schema(fields: list[str]) -> StructType:
    """Every field as text, plus the column that receives malformed lines."""
    if MALFORMED_FIELD in fields:
        raise ValueError(f"field name {MALFORMED_FIELD!r} is reserved")
    return StructType(
        [StructField(f, StringType(), True) for f in fields]
        + [StructField(MALFORMED_FIELD, StringType(), True)]
    )


def decode_struct(line: Column, fields: list[str]) -> Column:
    """Decode the named top-level keys of a JSON line as text, strictly."""
    return F.from_json(line, decode_schema(fields), STRICT_JSON_OPTIONS)


def is_well_formed(line: Column, decoded: Column) -> Column:
    """One strict JSON object: the shape test plus no decoder complaint."""
    return single_object_shape(line) & decoded.getField(MALFORMED_FIELD).isNull()


def well_formed_object(line: Column) -> Column:
    """Stand-alone strictness test for a line, decoding no field."""
    return is_well_formed(line, decode_struct(line, []))


def variant_value(line: Column, field: str) -> Column:
    """One top-level value of the line as a variant (used on rare rows only)."""
    return F.variant_get(F.try_parse_json(line), _field_path(field), "variant")


def whole_number(marked: Column) -> Column:
    """The integer that a number from :func:`numbers_as_text` stands for, judged by its digits; NULL if it has a fraction.

    The exponent moves the point through the digits, so nothing is rounded.
    Text without the mark was a string in the record and is no number here.
    """
    pattern = "^" + NUMBER_MARK + r"(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]{1,9}))?$"

    def moved_point(text: Column) -> Column:
        sign, before, after, exponent = (F.regexp_extract(text, pattern, n) for n in (1, 2, 3, 4))
        digits = F.concat(before, after)
        shift = F.coalesce(F.nullif(exponent, F.lit("")).cast("int"), F.lit(0)) - F.length(after)
        # Twenty more digits are beyond any 64-bit integer already.
        digits = F.concat(digits, F.repeat(F.lit("0"), F.least(F.greatest(shift, F.lit(0)), F.lit(20))))
        point = F.greatest(F.length(digits) + F.least(shift, F.lit(0)), F.lit(0))
        fraction = F.substring(digits, point + 1, F.length(digits))
        whole = F.concat(sign, F.lit("0"), F.substring(digits, F.lit(1), point))
        return F.when((before != "") & ~fraction.rlike("[1-9]"), whole.try_cast("bigint"))

    # Bound once, so that the text is not parsed again for each use above.
    return F.get(F.transform(F.array(marked), moved_point), 0)


def coerce(raw: Column, typ: str, line: Column, field: str) -> Column:
    """The typed value of one decoded field, or NULL when it cannot take ``typ``.

    ``raw`` is the field's text from :func:`decode_struct`.  A non-null ``raw``
    that coerces to NULL is a conversion error; see :func:`coercion_failed`.
    """
    if typ == "str":
        return raw
    if typ == "json":
        starts = F.substring(raw, 1, 1)
        return (
            F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(starts.isin("{", "["), raw)
            .otherwise(F.to_json(variant_value(line, field)))
        )
    if typ == "bool":
        return F.when(raw == "true", F.lit(True)).when(raw == "false", F.lit(False))
    if typ == "float":
        return F.when(raw.rlike(DECIMAL_TEXT), raw.try_cast("double"))
    if typ == "int":
        # Nested CASEs keep the second parse off every row whose text settles it.
        return F.when(raw.isNull(), F.lit(None).cast("bigint")).when(
            raw.rlike(INTEGER_TEXT), raw.try_cast("bigint")
        ).when(raw.rlike(JSON_NUMBER), whole_number(F.variant_get(F.try_parse_json(numbers_as_text(line)), _field_path(field), "string")))
    raise ValueError(f"unknown spec type {typ!r}")


def coercion_failed(raw: Column, value: Column) -> Column:
    return raw.isNotNull() & value.isNull()


def record_bytes(line: Column) -> Column:
    """UTF-8 size of a line without its line break."""
    ending = F.when(line.endswith("\r\n"), 2).when(line.endswith("\n") | line.endswith("\r"), 1).otherwise(0)
    return F.octet_length(line) - ending


def truncate_example(text: Column, width: int = 120) -> Column:
    """Keep ``width`` characters and append ``...`` when the text was longer."""
    return F.when(
        F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))
    ).otherwise(text)


#: First character of a number that :func:`numbers_as_text` has turned into a string.
NUMBER_MARK = "\u0002"


def numbers_as_text(line: Column) -> Column:
    """The JSON text with each number as a string of :data:`NUMBER_MARK` and the number as written.

    JSON parsers round long numbers and drop trailing zeros; as strings they
    pass unchanged.  Escaped backslashes and quotes are set aside meanwhile, so
    a string ends at the next quote and numbers inside strings are left alone.
    """

    def replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
        for old, new in pairs:
            text = F.replace(text, F.lit(old), F.lit(new))
        return text

    escapes = [("\\\\", "\u0004"), ('\\"', "\u0005")]
    marked = F.regexp_replace(replaced(line, escapes), r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\u0002$2\u0003")
    return replaced(marked, [("\u0002\u0003", ""), ("\u0002", '"\\u0002'), ("\u0003", '"'), *((new, old) for old, new in escapes)])


def numbers_restored(text: Column) -> Column:
    """Undo :func:`numbers_as_text` in a value's text, whether the value is a number or holds some."""
    inside = F.regexp_replace(text, r'"\\u0002([^"]*+)"', "$1")
    return F.when(text.startswith(NUMBER_MARK), F.substring(text, 2, 1 << 30)).otherwise(inside)
