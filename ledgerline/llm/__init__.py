"""Operators that prepare text corpora for training language models.

The package stands alone: nothing else in ledgerline imports it. Each module
holds one operator; ``queries`` applies them to whole tables.
"""
