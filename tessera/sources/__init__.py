"""Readers: nested signal files, the SDK feed, text points, Avro, packed binary, the tile store."""
