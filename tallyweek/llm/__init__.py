"""Text preprocessing for language model training: filtering, deduplication, mixing, archives and tokenization.

Each operator takes and returns DataFrames, and ``queries`` applies them to a directory of tables. Added
columns overwrite input columns with the same names; all other columns pass through unchanged.
"""
