"""Column functions over JSON text: response bodies and offer elements.

Spark's JSON functions ignore whatever follows the first value of a text.
Here a text counts only if it is one value and nothing else, and it is parsed
once for that check and for its content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _seal(text: Column) -> Column:
    """What follows a text in the array that frames it: no text holds its own hash, so none can end the array early."""
    return F.xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """True when the text is exactly one JSON value."""
    framed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), _seal(text), F.lit('"]')), "array<string>", STRICT)
    return F.coalesce(once(framed, lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1)) == _seal(text))), F.lit(False))


def whole_object(text: Column, fields: str = "") -> Column:
    """``text`` as a struct of ``fields``; null unless it is exactly one JSON object."""
    framed = F.concat(F.lit("["), text, F.lit(',{"seal":"'), _seal(text), F.lit('"}]'))
    parsed = F.from_json(framed, f"array<struct<{fields + ', ' if fields else ''}seal string>>", STRICT)
    return once(parsed, lambda p: F.when((F.size(p) == 2) & (F.get(p, F.lit(1))["seal"] == _seal(text)), F.get(p, F.lit(0))))


def object_keys(text: Column) -> Column:
    """The keys of the object that the text is; null when it is none."""
    return F.when(whole_object(text).isNotNull(), F.json_object_keys(text))


def results(body: Column) -> Column:
    """The ``resultats`` array as JSON texts, so that unknown offer keys survive
    and each element can be stored whole; null when absent, null or not an array."""
    return whole_object(body, "resultats array<string>")["resultats"]


def offers(body: Column) -> Column:
    """The elements of ``resultats``: ``payload`` (JSON text) and ``id``.

    ``id`` is a variant: null when the element is not an object or has no
    such key.  Repeated keys are accepted in sessions set up by
    ``session.prepare``.
    """
    read = F.transform(results(body), lambda text: F.struct(
        text.alias("payload"), F.when(F.startswith(text, F.lit("{")), F.from_json(text, "id variant")["id"]).alias("id"),
    ))
    # A JSON string that holds an object's text looks like that object. Bodies with such strings are rare and read again with types.
    typed = F.zip_with(
        results(body), whole_object(body, "resultats array<variant>")["resultats"],
        lambda text, value: F.struct(text.alias("payload"), F.try_variant_get(value, "$.id", "variant").alias("id")),
    )
    return F.when(F.contains(body, F.lit('"{')) | F.contains(body, F.lit('"\\u007')), typed).otherwise(read)


def string_id(value: Column) -> Column:
    """The id (see :func:`offers`) when it is a JSON string; a numeric or null id is not one."""
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def first_of_each_id(elements: Column) -> Column:
    """The :func:`offers` of one page as (position, offer_id, payload), an id that the page repeats only where it first stands."""
    numbered = F.transform(elements, lambda e, i: F.struct(
        i.alias("position"), string_id(e["id"]).alias("offer_id"), e["payload"].alias("payload"),
    ))
    return once(numbered, lambda page: once(
        F.transform(page, lambda e: e["offer_id"]),
        lambda ids: F.filter(page, lambda e: F.array_position(ids, e["offer_id"]) == e["position"] + 1),
    ))


def body_fields(body: Column) -> Column:
    """The facts about a response body that the jobs need.

    ``is_object``: the text is a JSON object; ``has_results``: it has a
    ``resultats`` key; ``n_results``: the length of that key's array (null
    when it is none).
    """
    return once(whole_object(body, "resultats array<string>"), lambda found: F.struct(
        found.isNotNull().alias("is_object"),
        F.when(found.isNull(), False).when(found["resultats"].isNotNull(), True)
        .otherwise(F.array_contains(F.json_object_keys(body), F.lit("resultats"))).alias("has_results"),
        F.when(found["resultats"].isNotNull(), F.size(found["resultats"])).alias("n_results"),
    ))


def json_equal(a: Column, b: Column) -> Column:
    """Equality of two JSON texts as JSON values (key order ignored)."""
    return F.to_json(F.try_parse_json(a)) == F.to_json(F.try_parse_json(b))
