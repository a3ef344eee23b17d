from flowlens.sources.tables import read_table, stream_folder, stream_table, table_path
from flowlens.sources.topic import decode_records, dedupe_records, read_topic

__all__ = ["read_table", "table_path", "stream_table", "stream_folder", "decode_records", "dedupe_records", "read_topic"]
