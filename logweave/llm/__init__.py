"""Operators for preparing language-model training text: filters, dedup, mixing, search and tokenizing.

Every operator takes a DataFrame of documents (or vectors) and returns one; `queries` holds the
jobs that apply them with production settings to a folder of tables. The rest of the library does
not depend on this subpackage.
"""
