"""Prepare a text corpus for language model training: extract, filter, deduplicate, redact, mix and pack.

Every operator takes a DataFrame, reads only the columns listed in its docstring, and ignores all
others regardless of name. Empty input produces empty output. Nothing else in the library
depends on this package.
"""
