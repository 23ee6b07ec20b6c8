"""Text preprocessing for language models: extraction, filtering, deduplication, search, tokenization and archiving.

Operators read the columns ``doc_id`` and ``text`` (``page_id``, ``url`` and ``html`` for web pages) and ignore all
other columns, regardless of name. Null text is treated as empty. Nothing else in the library imports this package.
"""
