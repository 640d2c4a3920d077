"""Column expressions that read one processed-zone NDJSON line.

A line is parsed once into a Variant.  Each of the five staging fields is then
read with its fixed type; a field that is present and not JSON null but does
not convert marks the line bad, and a bad line fails its whole file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxlake.functions import documents as D

# ISO-8601 instant with an optional fraction of up to six digits and an offset.
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _field(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _given(doc: Column, name: str) -> Column:
    """True when the field is present and not JSON null."""
    v = _field(doc, name)
    return v.isNotNull() & ~F.coalesce(F.is_variant_null(v), F.lit(True))


def _text(doc: Column, name: str) -> Column:
    return F.try_variant_get(doc, f"$.{name}", "string")


def instant(text: Column) -> Column:
    """ISO-8601 text with offset as a timestamp; NULL when it is not one."""
    return F.try_to_timestamp(text, F.lit(INSTANT_PATTERN))


def parse_line(line: Column) -> Column:
    """Variant of a line, NULL when it is not one complete JSON value.

    Add it as a column of its own before :func:`typed_fields`, so the line
    is parsed once and every field reads the parsed value.
    """
    return D.parse(line)


def typed_fields(doc: Column, scale: int = 18) -> dict[str, Column]:
    """The five staging fields of a parsed line and a ``bad`` flag.

    ``bad`` is true when the line is not a JSON object or a present, non-null
    field does not read as its type: a real yyyy-MM-dd date, a decimal rate
    (JSON number or string holding one) and an ISO-8601 load time.
    """
    is_object = F.try_variant_get(doc, "$", "map<string,variant>").isNotNull()
    values = {
        "fx_date": D.strict_date(_text(doc, "fx_date")),
        "base": _text(doc, "base"),
        "symbol": _text(doc, "symbol"),
        "rate": D.exact_decimal(_text(doc, "rate"), scale),
        "load_ts": instant(_text(doc, "load_ts")),
    }
    bad = ~F.coalesce(is_object, F.lit(False))
    for name, value in values.items():
        bad = bad | (_given(doc, name) & value.isNull())
    values["bad"] = bad
    values["rate_field_present"] = F.coalesce(_field(doc, "rate").isNotNull(), F.lit(False))
    values["fx_date_text"] = _text(doc, "fx_date")
    return values


def is_blank(line: Column) -> Column:
    """An empty line, skipped by the reader."""
    return F.trim(line) == ""
