from flowlens.functions.json import integer_text, is_json_object, json_fields, number_text, compact_json
from flowlens.functions.text import java_split, lower_words
from flowlens.functions.time import floor_div, local_day_from_ms, local_day_from_ts

__all__ = [
    "integer_text", "is_json_object", "json_fields", "number_text", "compact_json",
    "java_split", "lower_words", "floor_div", "local_day_from_ms", "local_day_from_ts",
]
