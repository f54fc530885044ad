"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator that takes and returns DataFrames. ``jobs`` applies
them to whole tables; ``corpus_pipeline.py`` at the repository top chains five of them.
"""
