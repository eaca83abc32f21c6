"""Readers for the raw inputs: posting lines, uploaded posting files, the taxonomy."""
