"""Analyses implemented as DataFrame transformations.

An ``incidents`` argument must have the study's grouping keys (``year``, ``month``, ``hour``), as
provided by the loaders and the ingest job. A ``reports`` argument is the unmodified stored table.
Unless a function says otherwise, text is compared exactly and rows are not deduplicated.
"""
