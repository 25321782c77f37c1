"""Readers for stored tables, landed files, and the XML, CSV, ZIP and HTML they contain."""
