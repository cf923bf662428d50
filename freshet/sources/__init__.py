"""Readers and writers for versioned sources, snapshot tables, catalog tables and topics."""
