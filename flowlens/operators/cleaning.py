"""Cleaning raw click lines into typed click records.

The cheap substring tests run before any JSON parsing, so most junk never reaches
the parser; one ``from_json`` pass both extracts fields and flags malformed objects.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.json import compact_json, integer_text

CLICK_FIELDS = ["user_id", "action", "timestamp"]


class Cleaned(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def click_prefilter(payload: Column) -> Column:
    """Lines containing CLICK that start with '{' and end with '}' (case-sensitive, untrimmed)."""
    return (
        payload.isNotNull()
        & payload.contains("CLICK")
        & payload.startswith("{")
        & payload.endswith("}")
    )


# One pair of braces and no single quotes: nothing can follow the object that json_tuple reads.
FLAT_OBJECT = r"^\s*\{[^{}']*\}\s*$"


def _one_value(text: Column) -> Column:
    """Whether the whole text is one strict JSON value.

    The parsers stop after the first value, so the text is put inside an array and an object:
    anything that follows the value breaks one of them.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object & F.try_parse_json(text).isNotNull(), F.lit(False))


def parse_object(df: DataFrame, payload: str, names: list[str]) -> DataFrame:
    """Add ``_obj``: the named top-level fields as text, and ``_obj._valid``.

    Fields come from one streaming ``json_tuple`` pass (a string gives its characters,
    any other value its JSON text, null or missing gives null).  ``json_tuple`` yields
    all nulls for malformed text, so only rows whose fields are all null are parsed a
    second time to tell a malformed line from an object without those fields.
    """
    fields = [f"_f{i}" for i in range(len(names))]
    out = df.select("*", F.json_tuple(F.col(payload), *names).alias(*fields))
    all_null = None
    for f in fields:
        all_null = F.col(f).isNull() if all_null is None else all_null & F.col(f).isNull()
    valid = F.when(F.col(payload).isNull(), F.lit(False)).when(
        ~F.col(payload).rlike(FLAT_OBJECT) & ~_one_value(F.col(payload)), F.lit(False)
    ).when(
        all_null, F.coalesce(F.json_object_keys(F.col(payload)).isNotNull(), F.lit(False))
    ).otherwise(F.lit(True))
    obj = F.struct(*[F.col(f).alias(n) for f, n in zip(fields, names)], valid.alias("_valid"))
    return out.withColumn("_obj", obj).drop(*fields)


def is_object(payload: str) -> Column:
    """True for rows whose payload parsed as a JSON object (see ``parse_object``)."""
    return F.col("_obj._valid")


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def clean_clicks(
    raw: DataFrame,
    strict: bool = False,
    payload: str = "payload",
    carry: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
    extra: tuple[str, ...] = (),
) -> Cleaned:
    """Clean raw click lines.

    Default rules keep a parsed object when ``user_id`` or ``action`` is a non-empty
    string.  ``strict=True`` also requires ``action`` exactly CLICK and a non-empty user.
    Passing lines that are not JSON objects go to ``rejects`` with their position.

    Output columns: the ``carry`` columns, ``user_id``, ``action``, ``ts_ms``,
    ``clean_json`` (keys action, timestamp, user_id; nulls left out), then ``extra``.
    """
    pre = parse_object(raw.where(click_prefilter(F.col(payload))), payload, CLICK_FIELDS)
    return split_parsed(pre, strict, payload, carry, extra)


def split_parsed(
    pre: DataFrame,
    strict: bool = False,
    payload: str = "payload",
    carry: tuple[str, ...] = ("kafka_partition", "kafka_offset"),
    extra: tuple[str, ...] = (),
) -> Cleaned:
    """Kept rows and rejects of pre-filtered lines already parsed by ``parse_object``."""
    ok = is_object(payload)
    rejects = pre.where(~ok).select(*carry, F.col(payload).alias("payload"))
    user, action = F.col("_obj.user_id"), F.col("_obj.action")
    keep = non_empty(user) | non_empty(action)
    if strict:
        keep = keep & (action == "CLICK") & non_empty(user)
    ts_ms = integer_text(F.col("_obj.timestamp"))
    rows = pre.where(ok & keep).select(
        *carry,
        user.alias("user_id"),
        action.alias("action"),
        ts_ms.alias("ts_ms"),
        compact_json(action.alias("action"), ts_ms.alias("timestamp"), user.alias("user_id")).alias(
            "clean_json"
        ),
        *extra,
    )
    return Cleaned(rows, rejects)
