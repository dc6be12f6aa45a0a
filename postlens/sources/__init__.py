"""Readers: the message log (batch, file stream, Kafka), settings and geodata."""
