"""Preparing text corpora for language-model training: filtering, near-copy joins, secrets, tokens.

Every operator takes DataFrames and returns DataFrames.  Rows are read by column
name, so extra columns never clash with the ones an operator makes itself.
"""
