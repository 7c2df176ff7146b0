"""PII detection and redaction using only native Spark expressions.

``candidates`` generates overlapping spans, ``model`` scores ambiguous ones with boosted trees,
``examples`` generates annotated training texts, and ``redaction`` selects and replaces spans.
"""
