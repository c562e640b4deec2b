"""Parsing text that must be exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: Column) -> Column:
    """``text`` as a variant, or null unless it is one JSON value and nothing else.

    The parser ignores what follows a value.  Text that also parses as the
    only element of a list and as a field of an object has nothing after it.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = field.isNotNull() & (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1)
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
