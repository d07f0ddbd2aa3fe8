"""Text corpus preprocessing for language model training.

Operators select their required columns by name and ignore the rest. They do not assume that
``doc_id`` is unique or non-null. The rest of the library doesn't depend on this package.
"""
