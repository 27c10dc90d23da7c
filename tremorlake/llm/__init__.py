"""Text corpus preparation for LLM training: archive handling, filtering, scanning, scoring, packing and sharding.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators read only the columns they specify, so
additional columns can have any name. The ``drop_`` and ``redact_`` variants preserve all input columns.
"""
