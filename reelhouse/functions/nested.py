"""Decode and encode the catalog's list cells.

A list cell is text holding a list of records, written either as JSON or in
Python-literal syntax (single quotes, ``None``, ``True``, ``False``).  Decoding
stays inside the JVM: three anchored rewrites turn the Python keywords that sit
outside quoted text into their JSON spelling, ``\\xNN`` escapes become
``\\u00NN``, and ``from_json`` with single quotes allowed parses the result.
Numbers are converted after parsing, so quoted text keeps its exact characters.
A cell decodes only if its whole text is one list, so a lone record, trailing
text or a truncated cell gives null instead of a partial value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.schemas import LIST_CELL_TYPES

# Replace one Python keyword that stands outside single- or double-quoted text.
# ``\G`` chains each match to the end of the previous one, so the scan walks the
# cell left to right and never starts inside a string literal.
_KEYWORD_REWRITE = (
    r"""\G((?:[^'"{first}]++|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|{first}(?!{rest}))*+){first}{rest}"""
)
_PY_KEYWORDS = (("N", "one", "null"), ("T", "rue", "true"), ("F", "alse", "false"))
# A \xNN escape that is not itself escaped.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
# One list from the first to the last character; brackets inside quoted text do not count,
# and a record may hold lists of its own.
_OUTSIDE_BRACKETS = r"""[^\[\]'"]++|'(?:[^'\\]++|\\[\s\S])*+'|"(?:[^"\\]++|\\[\s\S])*+\""""
_WHOLE_LIST = rf"^\s*\[(?:{_OUTSIDE_BRACKETS}|\[(?:{_OUTSIDE_BRACKETS})*+\])*+\]\s*$"
# Text without any of these is JSON already, as far as the rewrites go.
_REWRITTEN = r"None|True|False|\\x"
# May follow a key as a whole number with a decimal point; quoted text may look the same.
_WHOLE_DECIMAL = r":\s*-?[0-9]+\.0+\s*[,}]"

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}


def as_json_text(cell: Column) -> Column:
    """Rewrite a list cell written as a Python literal into JSON text."""
    out = cell
    for first, rest, json_word in _PY_KEYWORDS:
        out = F.regexp_replace(out, _KEYWORD_REWRITE.format(first=first, rest=rest), "$1" + json_word)
    out = F.regexp_replace(out, _HEX_ESCAPE, "$1\\\\u00$2")
    return F.when(cell.rlike(_REWRITTEN), out).otherwise(cell)


def element_type(column_name: str, fields: tuple[str, ...] | None = None) -> T.ArrayType:
    """Array type of a list column, optionally keeping only some record fields."""
    array_type = LIST_CELL_TYPES[column_name]
    if fields is None:
        return array_type
    kept = [f for f in array_type.elementType.fields if f.name in fields]
    return T.ArrayType(T.StructType(kept))


def decode_list(cell: Column, column_name: str, fields: tuple[str, ...] | None = None) -> Column:
    """Typed array of records for a list cell; null when the cell does not decode.

    ``fields`` limits the decoded records to the fields a caller needs, which
    saves building the rest; which cells decode does not change.  Callers that
    use the result more than once should first project it into a column, so
    the decoding runs once per cell.
    """
    text, kind = as_json_text(cell), element_type(column_name, fields)
    parsed = F.from_json(text, kind, JSON_OPTIONS)
    exact = F.when(cell.rlike(_WHOLE_DECIMAL), _numbers_converted_last(text, kind)).otherwise(parsed)
    return F.when(cell.rlike(_WHOLE_LIST), exact)


def _numbers_converted_last(text: Column, kind: T.ArrayType) -> Column:
    """Records whose integers may be written with a decimal point, as in ``7.0``."""
    record = kind.elementType.fields
    as_text = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in record]))

    def value(r: Column, f: T.StructField) -> Column:
        if isinstance(f.dataType, T.StringType):
            return r[f.name]
        number = r[f.name].try_cast("decimal(38,9)")
        return F.when(number % 1 == 0, number.try_cast(f.dataType))

    def converted(r: Column) -> Column:
        return F.when(r.isNotNull(), F.struct(*[value(r, f).alias(f.name) for f in record]))

    return F.transform(F.from_json(text, as_text, JSON_OPTIONS), converted)


def record_names(records: Column) -> Column:
    """Names of the records in order; empty if the list is null or any name is missing."""
    return F.when(
        records.isNull() | F.exists(records, lambda r: r.isNull() | r["name"].isNull()),
        F.array().cast("array<string>"),
    ).otherwise(F.transform(records, lambda r: r["name"]))


def first_names(records: Column, n: int = 5) -> Column:
    """Names of the first ``n`` records by list position, as :func:`record_names`."""
    return record_names(F.slice(records, 1, n))


def first_director(crew: Column) -> Column:
    """Name of the first crew record whose job is exactly ``Director``, else ``Unknown``."""
    directors = F.filter(crew, lambda r: (r["job"] == F.lit("Director")) & r["name"].isNotNull())
    return F.coalesce(F.get(directors, 0)["name"], F.lit("Unknown"))


def encode_list(records: Column) -> Column:
    """Compact JSON text of a typed list; null fields are left out, null lists stay null."""
    return F.to_json(records, {"ignoreNullFields": "true"})


def has_nameless_record(records: Column) -> Column:
    """True when a decoded list holds a record without a name."""
    return F.coalesce(
        F.exists(records, lambda r: r.isNull() | r["name"].isNull()), F.lit(False)
    )
