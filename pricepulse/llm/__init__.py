"""Text-corpus operators for preparing training data: scoring, mixing, tokens, secrets, copies and search.

Nothing else in the package imports this subpackage.
"""
