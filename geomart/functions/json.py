"""JSON expressions over response bodies, built on Spark's VARIANT type.

A body is parsed once with ``try_parse_json`` (malformed or truncated text gives
null); fields are then read by path with ``variant_get``. Typed reads follow the
landing contracts: an id column takes only JSON integers (a quoted id is null) and
a text column keeps strings as they are and other scalars as their JSON text.

VARIANT keeps a number's value, not its characters: ``1.50`` would come back as
``1.5``. Numbers it would rewrite are therefore parsed as texts behind
``NUMBER_MARK``, a code point that Unicode sets aside for internal use, and every
reader here takes them for the numbers they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Leading word of a variant's schema and the JSON type it stands for.
TYPE_NAMES = (("TINYINT", "integer"), ("SMALLINT", "integer"), ("INT", "integer"), ("BIGINT", "integer"),
              ("DECIMAL", "number"), ("DOUBLE", "number"), ("FLOAT", "number"),
              ("STRING", "string"), ("BOOLEAN", "boolean"), ("OBJECT", "object"), ("ARRAY", "array"))


def json_path(keys: Sequence[str]) -> str:
    """Variant path for a key sequence; bracket form keeps dots and hyphens literal."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


NUMBER_MARK = "\ufdd0"

# Texts with numbers that VARIANT may rewrite: with a fraction or an exponent, of 19 digits or more, or minus zero.
# All other digits and minus signs are passed in one run from the start, several times faster than a search at every place.
_MAY_REWRITE = r"\A(?:[^0-9-]*+(?:[0-9]{1,18}+(?![0-9.eE])|-(?!0)))*+[^0-9-]*+[0-9-]"
# One of them, behind any stretch of whole strings, plain integers and other characters.
_PLAIN = r'[^"0-9-]|"(?:[^"\\]|\\.)*+"|(?:-?[1-9][0-9]{0,17}|0)(?![0-9.eE])'
_REWRITTEN = rf"\G((?:{_PLAIN})*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?)(?=[\s,\]}}])"


def keep_numbers(text: Column) -> Column:
    """JSON text with each number that VARIANT would rewrite as a marked string; invalid text stays invalid."""
    return F.when(text.rlike(_MAY_REWRITE), F.regexp_replace(text, _REWRITTEN, f'$1"{NUMBER_MARK}$2"')).otherwise(text)


def element_text(v: Column) -> Column:
    """The JSON text of an element, its numbers as they were written."""
    return F.regexp_replace(F.to_json(v), f'"{NUMBER_MARK}([^"]*)"', "$1")


END_MARK = "end of the body"
LARGEST_BODY = 64 << 20


def parse_with_mark(body: Column) -> Column:
    """The body and a closing mark, parsed as the two elements of one array.

    The parser stops after a text's first value and would accept anything behind it.
    Only if nothing else stands between the body and the mark does the result have
    exactly two elements.
    """
    return F.try_parse_json(F.concat(F.lit("["), keep_numbers(body), F.lit(f',"{END_MARK}"]')))


def whole_array(both: Column) -> Column:
    """The elements of a body parsed by :func:`parse_with_mark`, if it is one array; else null."""
    whole = (F.try_variant_get(both, "$[1]", "string") == END_MARK) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(both, "$[0]", "array<variant>"))


def parse_array(body: Column) -> Column:
    """The body's top-level elements when the whole text is one JSON array; else null."""
    return whole_array(parse_with_mark(body))


def refuse_oversized(items: Column, body: Column, name: Column) -> Column:
    """``items``, or an error that names the page if a body too large for the parser gave none."""
    text = F.concat(F.lit("body too large to parse: "), name)
    return F.when(items.isNull() & (F.octet_length(body) > LARGEST_BODY), F.raise_error(text).cast("array<variant>")).otherwise(items)


def field(v: Column, keys: Sequence[str]) -> Column:
    """The variant at a path; null when a key or an ancestor object is missing."""
    return F.try_variant_get(v, json_path(keys), "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a variant: integer, number, string, boolean, object or array.

    JSON null and a missing value both give null. The variant's schema is computed
    once and its leading word looked up in a literal map, which keeps the
    expression small when many fields are typed in one projection.
    """
    schema = F.schema_of_variant(v)
    names = F.create_map(*[F.lit(x) for pair in TYPE_NAMES for x in pair])
    # A marked number counts by its characters: no fraction and no exponent make an integer.
    text = F.try_variant_get(v, "$", "string")
    number = F.regexp_extract(text, f"^{NUMBER_MARK}-?[0-9]+([.eE]?)", 0)
    marked = F.when(number.rlike("[.eE]$"), "number").when(F.length(number) > 0, "integer").otherwise("string")
    # Nearly all fields are plain strings and integers: those need no regular expression.
    return (F.when(schema == "STRING", F.when(text.startswith(NUMBER_MARK), marked).otherwise("string"))
            .when(schema == "BIGINT", "integer")
            .otherwise(F.try_element_at(names, F.regexp_extract(schema, "^[A-Z]+", 0))))


def get_bigint(v: Column, keys: Sequence[str]) -> Column:
    """A JSON integer at a path as bigint; any other type (a quoted number too) is null."""
    f = field(v, keys)
    marked = F.regexp_extract(F.try_variant_get(f, "$", "string"), f"^{NUMBER_MARK}(-?[0-9]+)$", 1)
    kind = F.schema_of_variant(f)
    return (F.when(kind.isin(*INTEGRAL), F.try_variant_get(f, "$", "bigint"))
            .when(kind == "STRING", marked.try_cast("bigint")))


def get_text(v: Column, keys: Sequence[str]) -> Column:
    """A string at a path unchanged; other scalars as their JSON text; JSON null is null."""
    return F.ltrim(F.try_variant_get(v, json_path(keys), "string"), F.lit(NUMBER_MARK))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
