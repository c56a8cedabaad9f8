"""Text corpus preparation for language models: filtering, deduplication, audits and tokenisation.

Operators take and return DataFrames and read only the columns they name. ``queries`` applies
each of them to the tables in a data directory. Nothing else in the library depends on this package.
"""
