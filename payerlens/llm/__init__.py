"""Preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` runs
them over stored tables with production parameters.
"""
