"""Strict JSON text handling with Spark's variant type, all as Column expressions.

``try_parse_json`` rejects non-standard JSON but stops after the first value, so a
text is checked whole by parsing ``[text,"<end marker>"]`` and requiring the marker
to be the array's last element: the values before it are exactly the text's values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A JSON string no payload contains; it must come back as the last array element.
END_MARKER = '"\\u0000tablecourier-end\\u0000"'


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a function of one Column).

    Spark does not share a subexpression between the branches of a conditional, so
    an expensive value used several times in one expression is bound through a
    one-element ``transform``.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def json_values(text: Column) -> Column:
    """The values of ``[`` + text + ``]`` as ``array<variant>``; null if that does not parse."""
    body = F.when(text.rlike(r"\A[ \t\r\n]*\z"), text).otherwise(F.concat(text, F.lit(",")))
    arr = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), body, F.lit(END_MARKER), F.lit("]"))),
                            "$", "array<variant>")

    def check(a: Column) -> Column:
        n = F.size(a)
        last_ok = F.try_variant_get(F.element_at(a, -1), "$", "string") == \
            F.lit("\u0000tablecourier-end\u0000")
        return F.when(a.isNotNull() & (n >= 1) & F.coalesce(last_ok, F.lit(False)), F.slice(a, 1, n - 1))

    return let(arr, check)


def one_value(text: Column) -> Column:
    """The single JSON value the whole text holds (white space around allowed), else null."""
    return let(json_values(text), lambda v: F.when(F.size(v) == 1, F.element_at(v, 1)))


def kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean, null."""
    s = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(s.startswith("OBJECT"), "object")
            .when(s.startswith("ARRAY"), "array")
            .when(s == "STRING", "string")
            .when(s == "BOOLEAN", "boolean")
            .when(s == "VOID", "null")
            .otherwise("number"))


def one_object(text: Column) -> Column:
    """The text's value as ``map<string,variant>`` when it is exactly one JSON object."""
    return F.try_variant_get(one_value(text), "$", "map<string,variant>")


def json_failure(text: Column) -> Column:
    """Why a text is not exactly one JSON object, or null when it is."""
    def why(vals: Column) -> Column:
        return (F.when(vals.isNull(), "payload is not valid JSON")
                .when(F.size(vals) == 0, "empty payload")
                .when(F.size(vals) > 1, "payload holds several JSON values")
                .when(F.try_variant_get(F.element_at(vals, 1), "$", "map<string,variant>").isNull(),
                      "payload is not a JSON object"))

    return let(json_values(text), why)


def flatten_members(obj: Column) -> Column:
    """Replace object and array member values by their JSON text (as strings)."""
    return F.transform_values(
        obj, lambda k, x: F.when(kind(x).isin("object", "array"), F.to_json(x).cast("variant"))
        .otherwise(x))


def member(obj: Column, name: str) -> Column:
    """A member's variant value (null when missing)."""
    return F.try_element_at(obj, F.lit(name))


def member_string(obj: Column, name: str) -> Column:
    """A member's value when it is a JSON string, else null."""
    v = member(obj, name)
    return F.when(kind(v) == "string", F.try_variant_get(v, "$", "string"))


def is_json_integer(v: Column) -> Column:
    """A JSON number written without fraction or exponent that fits 64 bits."""
    return F.schema_of_variant(v).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
