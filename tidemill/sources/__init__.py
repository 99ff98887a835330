"""Data sources: captured tables, file streams, sockets and topics."""
