"""Operators for preparing text corpora: filtering, de-duplication, search, scoring and mixing."""
