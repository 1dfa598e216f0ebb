"""Readers: stored tables, topic payloads, Avro files and ordered replays."""
