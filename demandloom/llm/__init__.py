"""Text corpus preparation for language-model training: filtering, deduplication, search, tokenization and storage.

Operators read only the columns they name, so extra columns never cause name collisions. Null text is treated as
empty, and an empty input gives an empty result. Each operator documents how it handles null and duplicate ids.
"""
