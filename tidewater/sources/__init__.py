"""Readers: landed topic tables, topic-shaped streams, and JSON message decoding."""

from tidewater.sources.tables import read_table, read_stream_table, read_lines, distinct_messages, is_delete_row
from tidewater.sources.messages import decode_products, decode_inventory, PRODUCT_FIELDS

__all__ = [
    "read_table",
    "read_stream_table",
    "read_lines",
    "distinct_messages",
    "is_delete_row",
    "decode_products",
    "decode_inventory",
    "PRODUCT_FIELDS",
]
