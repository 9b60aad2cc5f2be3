"""Readers, parsers and writers: text lines, JSON Lines events, tagged CSV records and Avro."""
