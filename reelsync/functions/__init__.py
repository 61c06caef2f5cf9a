"""Column expressions: JSON field access with exact JSON types, key checks and coercions."""

from reelsync.functions.columns import (
    coerce_types, fill_defaults, first_element, object_id_hex, to_json_message, utf8_decode,
    utf8_encode,
)
from reelsync.functions.json import (
    as_string_array, is_json_object, json_kind, json_number, json_number_text, json_string, json_string_array,
    parse_json, truncate_to_int,
)

__all__ = [
    "coerce_types", "fill_defaults", "first_element", "object_id_hex", "to_json_message",
    "utf8_decode", "utf8_encode", "as_string_array", "is_json_object", "json_kind", "json_number",
    "json_number_text", "json_string", "json_string_array", "parse_json", "truncate_to_int",
]
