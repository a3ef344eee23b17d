"""JSON columns: validity, typed field extraction and compact re-encoding.

Fields are first read as text: a JSON string gives its characters, any other value
its JSON text (so the number 42 gives "42"), JSON null or a missing field gives null.
Typed values are then derived from that text with the rules each job needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_PATTERN = r"\A-?[0-9]+\z"  # whole text; Java's $ would also match before a final line break


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_json_object(payload: Column | str) -> Column:
    """True when the text parses as a JSON object; null text is not an object."""
    return F.coalesce(F.json_object_keys(_c(payload)).isNotNull(), F.lit(False))


def json_fields(payload: Column | str, names: list[str]) -> Column:
    """A struct of the named top-level fields, each as text."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(_c(payload), schema)


def integer_text(text: Column | str, type_name: str = "bigint") -> Column:
    """An optional minus sign and ASCII digits only, read as an integer; otherwise null.

    Out-of-range values are null too.
    """
    t = _c(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(type_name))


def number_text(text: Column | str) -> Column:
    """A JSON number or numeric string as a double; anything else null."""
    return _c(text).try_cast("double")


def compact_json(*cols: Column) -> Column:
    """Compact JSON object of the given (aliased) columns in the given key order.

    Null fields are left out and non-ASCII characters are written as themselves.
    """
    return F.to_json(F.struct(*cols))
