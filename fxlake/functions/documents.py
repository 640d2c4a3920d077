"""Column expressions over one raw rates document.

A document is parsed once into a Variant; every check and the flattening then
work on that value row by row, inside whole-stage code generation, without a
Python round trip.  Checks that span a whole document (does every value
convert?) are higher-order functions over its maps, so they need no shuffle.

``spark.sql.variant.allowDuplicateKeys`` must be true so that a key repeated
inside an object keeps its last value instead of failing the parse; call
:func:`enable_duplicate_keys` on the session first.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END = "end of document"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let a repeated JSON key keep its last value, as JSON readers usually do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(payload: Column) -> Column:
    """Variant of the document text, NULL when it is not one complete JSON value.

    The parser ignores what follows a complete value.  The text is therefore read as the first of
    two array elements, and the second one must still be in its place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(f',"{_END}"]')))
    whole = lambda v: (F.try_variant_get(v, "$[1]", "string") == _END) & F.try_variant_get(v, "$[2]", "variant").isNull()
    # the function's argument holds the parsed value, so the text is parsed once
    return F.get(F.transform(F.array(pair), lambda v: F.when(whole(v), F.try_variant_get(v, "$[0]", "variant"))), 0)


def base_type(doc: Column) -> Column:
    """Type name of the top-level ``base`` value ('STRING', 'BIGINT', ...)."""
    return F.schema_of_variant(F.try_variant_get(doc, "$.base", "variant"))


def rates_map(doc: Column) -> Column:
    """``rates`` as map<day, variant>; NULL when missing or not an object."""
    return F.try_variant_get(doc, "$.rates", "map<string,variant>")


def day_texts(doc: Column) -> Column:
    """map<day, map<symbol, rate text>> with NULL for a day that is no object.

    One cast of the parsed document: a day that is not an object becomes
    NULL on its own, the other days are kept.  A rate's text is the number
    as written for a JSON number, the content for a JSON string and NULL for
    JSON null.
    """
    return F.try_variant_get(doc, "$.rates", "map<string,map<string,string>>")


def status(doc: Column, rates: Column, days: Column) -> Column:
    """First failing validation status of a document, else 'ok'."""
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    has_rows = F.exists(F.map_values(days), lambda day: F.coalesce(F.size(day) > 0, F.lit(False)))
    return (
        F.when(doc.isNull(), "bad_json")
        .when(~is_object, "bad_base")
        .when(F.coalesce(base_type(doc), F.lit("")) != "STRING", "bad_base")
        .when(F.try_variant_get(doc, "$.base", "string") == "", "bad_base")
        .when(rates.isNull() | (F.size(rates) == 0), "bad_rates")
        .when(~has_rows, "no_rows")
        .otherwise("ok")
    )


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL unless it is exactly that and real."""
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def exact_decimal(text: Column, scale: int = 18) -> Column:
    """Exact decimal of a number written as text; NULL when it is none."""
    return text.try_cast(f"decimal(37,{scale})")


def _non_empty_days(days: Column) -> Column:
    """Entries of the day map that hold at least one observation."""
    return F.filter(F.map_entries(days), lambda e: F.coalesce(F.size(e["value"]) > 0, F.lit(False)))


def all_values_convert(days: Column, scale: int = 18) -> Column:
    """True when every observation has a real date and a decimal or null rate."""
    return F.forall(
        _non_empty_days(days),
        lambda e: strict_date(e["key"]).isNotNull()
        & F.forall(
            F.map_values(e["value"]),
            lambda t: t.isNull() | exact_decimal(t, scale).isNotNull(),
        ),
    )


def has_null_rate(days: Column) -> Column:
    """True when some observation of the document has a JSON null rate."""
    return F.exists(
        _non_empty_days(days),
        lambda e: F.exists(F.map_values(e["value"]), lambda t: t.isNull()),
    )
