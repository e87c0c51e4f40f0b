"""Preparation of language-model training data: counts, filters, de-duplication, packing.

Nothing else in the package imports this subpackage.
"""
