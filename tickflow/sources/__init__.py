"""Readers for landed tables and trade-topic streams."""
