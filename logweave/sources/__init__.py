"""Readers and writers: typed log tables, raw CSV lines, staging, RDF text."""
