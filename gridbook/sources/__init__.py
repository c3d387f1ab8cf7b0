"""Readers that turn archives, XML documents, schemas and census files into DataFrames."""
