"""Column expressions over raw vendor replies.

A reply is parsed once, bar by bar, so a reply may be of any size; a single VARIANT for the whole reply could
not hold a long history. The classes, first rule that holds:

- ``api_error``: not valid JSON (empty text, HTML, truncated) or an object with an ``error`` key;
- ``invalid_format``: not a non-empty array, or its first element is not an object;
- ``no_price_data``: the first element's ``priceData`` is missing or anything but a non-empty array;
- ``ok``: otherwise. Elements after the first never matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

API_ERROR = "api_error"
INVALID_FORMAT = "invalid_format"
NO_PRICE_DATA = "no_price_data"
OK = "ok"
BODY_CLASSES = [API_ERROR, INVALID_FORMAT, NO_PRICE_DATA, OK]

# Variant type names that are JSON numbers.
_NUMERIC = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


# How JSON is read: nothing that the standard forbids is let through.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """Whether the text is one JSON value with nothing after it.

    Read as the only element of an array, text that goes on after the value shows. That reader accepts
    single quotes and raw control characters, so the text is also read strictly, as a field that is then passed over.
    """
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    field = F.concat(F.lit('{"reply":'), body, F.lit("}"))
    strict = F.from_json(field, "none int, malformed string", _STRICT | {"columnNameOfCorruptRecord": "malformed"})
    return F.coalesce(alone, F.lit(False)) & strict["malformed"].isNull()


def envelopes(body: Column) -> Column:
    """The elements of a reply that is an array, each with its ``priceData`` (NULL where that is not an array).

    An element that is not an object makes the first reading NULL; the second one takes any element.
    """
    objects = F.from_json(body, "array<struct<priceData:array<variant>>>", _STRICT)
    anything = F.transform(
        F.from_json(body, "array<variant>", _STRICT),
        lambda e: F.struct(F.try_variant_get(e, "$.priceData", "array<variant>").alias("priceData")),
    )
    return F.coalesce(objects, anything)


def parse_body(body: Column | str) -> Column:
    """The parsed reply, or NULL when it is not valid JSON.

    Fields: ``error`` (whether it is an object with that key) and ``envelopes`` (NULL unless it is an array that
    starts with an object).
    """
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.struct(
        F.coalesce(F.array_contains(F.json_object_keys(b), "error"), F.lit(False)).alias("error"),
        F.when(b.rlike(r"^\s*\[\s*\{"), envelopes(b)).alias("envelopes"),
    )
    return F.when(is_json(b), parsed)


# The fields of a raw bar, each kept as a variant until it is checked and typed.
RAW_BAR = (
    "struct<date:variant,timestamp:variant,open:variant,high:variant,low:variant,"
    "close:variant,volume:variant,volumeNotional:variant,tradesDone:variant>"
)


def price_data(v: Column) -> Column:
    """``priceData`` of the first envelope as raw bars (NULL when it is not an array).

    An element that is not an object becomes a NULL bar, so it still counts as a bar without a time.
    """
    return F.transform(v["envelopes"][0]["priceData"], lambda bar: F.try_variant_get(bar, "$", RAW_BAR))


def body_class(v: Column) -> Column:
    """Class of a parsed reply, one of :data:`BODY_CLASSES`."""
    return (
        F.when(v.isNull() | v["error"], F.lit(API_ERROR))
        .when(v["envelopes"].isNull(), F.lit(INVALID_FORMAT))
        .when(F.size(v["envelopes"][0]["priceData"]) > 0, F.lit(OK))
        .otherwise(F.lit(NO_PRICE_DATA))
    )


def _is_number(x: Column) -> Column:
    t = F.schema_of_variant(x)
    return t.isin(_NUMERIC) | t.startswith("DECIMAL")


def _number(x: Column) -> Column:
    """A JSON number as double; NULL when missing, null or not a number."""
    return F.when(_is_number(x), F.try_variant_get(x, "$", "double"))


def _whole_number(x: Column) -> Column:
    """A JSON number without fractional part as bigint (``75.0`` gives 75), else NULL."""
    d = F.try_variant_get(x, "$", "double")
    return F.when(_is_number(x) & (d == F.floor(d)), F.try_variant_get(x, "$", "bigint"))


def bar_time(b: Column) -> Column:
    """UTC instant of a raw bar: ``date`` when given and non-empty, else ``timestamp``.

    The text is read as ISO-8601; an offset or ``Z`` fixes the instant. A text without a full date gives
    NULL, since a bare time of day would be read as today's. An unreadable ``date`` is not replaced by
    ``timestamp``; it gives NULL.
    """
    date_text = F.try_variant_get(b["date"], "$", "string")
    ts_text = F.try_variant_get(b["timestamp"], "$", "string")
    text = F.when(date_text.isNotNull() & (date_text != F.lit("")), date_text).otherwise(ts_text)
    return F.when(text.rlike(r"^\s*\d{4,6}-\d{1,2}-\d{1,2}"), text.try_cast("timestamp"))


def typed_bar(b: Column) -> Column:
    """A raw bar as a typed struct; values that are not JSON numbers become NULL."""
    return F.struct(
        bar_time(b).alias("timestamp"),
        *[_number(b[c]).alias(c) for c in ("open", "high", "low", "close", "volume", "volumeNotional")],
        _whole_number(b["tradesDone"]).alias("tradesDone"),
    )


def typed_bars(v: Column) -> Column:
    """Typed bars of the first envelope, in body order."""
    return F.transform(price_data(v), typed_bar)
