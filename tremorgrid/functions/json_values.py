"""Extraction of typed values from untrusted JSON with no guaranteed schema."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"
_UNSIGNED_INTEGER_PATTERN = r"^\d+\z"
_END_SENTINEL = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_object(text: str) -> Column:
    """Parse the text as a variant, or return null unless it is exactly one complete JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array and must be followed directly by a random sentinel the input cannot forge.
    """
    wrapped = f"""concat('[{{"text":', {text}, '}},{{"{_END_SENTINEL}":0}}]')"""
    items = (
        f"from_json({wrapped}, 'array<map<string,variant>>', {_STRICT_JSON_OPTIONS})"
    )
    is_complete = f"size(get(items, 0)) = 1 AND map_contains_key(get(items, 1), '{_END_SENTINEL}')"
    document = (
        f"transform(array({items}), items -> if({is_complete}, items[0].text, NULL))[0]"
    )
    return F.expr(rf"if({text} RLIKE r'^\s*\{{', {document}, NULL)")


def json_text(document: str, path: str) -> Column:
    """Extract any non-null value as a string."""
    return F.expr(_text_sql(document, path))


def json_string(document: str, path: str) -> Column:
    """Extract a JSON string, or return null for any other type."""
    return F.expr(
        f"if({_type_sql(document, path)} = 'string', {_text_sql(document, path)}, NULL)"
    )


def json_number(document: str, path: str) -> Column:
    """Extract a finite double from a JSON number or a numeric string."""
    number = f"try_cast({_numeric_text_sql(document, path)} AS DOUBLE)"
    return F.expr(f"nullif(nullif({number}, double('inf')), double('-inf'))")


def json_whole_number(document: str, path: str) -> Column:
    """Extract an integer from a JSON number with no fractional part or a string of digits."""
    as_double, as_bigint = (
        f"try_variant_get({document}, '{path}', '{t}')" for t in ("double", "bigint")
    )
    is_integer = f"""{_text_sql(document, path)} RLIKE r'{_UNSIGNED_INTEGER_PATTERN}'
        OR ({as_double} % 1 <=> 0 AND {_type_sql(document, path)} = 'number')"""
    return F.expr(f"if({is_integer}, {as_bigint}, NULL)")


def json_epoch_millis(document: str, path: str) -> Column:
    """Extract a timestamp from epoch milliseconds given as a number or a numeric string."""
    return from_epoch_millis(F.expr(_numeric_text_sql(document, path)))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, keeping any fraction as microseconds.

    Values beyond roughly 30,000 years from the epoch return null.
    """
    return F.timestamp_micros((millis.try_cast("decimal(18, 3)") * 1000).cast("bigint"))


def json_type(value: str) -> Column:
    """Return a variant's JSON type: null, boolean, number, string, array or object."""
    return F.expr(_type_sql(value))


def _text_sql(document: str, path: str) -> str:
    return f"try_variant_get({document}, '{path}', 'string')"


def _numeric_text_sql(document: str, path: str) -> str:
    return f"regexp_extract({_text_sql(document, path)}, r'{_NUMBER_PATTERN}')"


def _type_sql(document: str, path: str | None = None) -> str:
    value = f"try_variant_get({document}, '{path}', 'variant')" if path else document
    type_names = "map('VO', 'null', 'BO', 'boolean', 'ST', 'string', 'AR', 'array', 'OB', 'object')"
    return f"coalesce(try_element_at({type_names}, left(schema_of_variant({value}), 2)), 'number')"
