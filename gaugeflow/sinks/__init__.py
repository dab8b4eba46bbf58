"""Sinks for tables, text files, topics, databases and custom writers."""
