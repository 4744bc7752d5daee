"""Operators for preparing language-model training data at corpus scale.

Every operator takes and returns DataFrames: near-duplicate and substring removal,
benchmark decontamination, language and quality scoring, main-text extraction, URL
verdicts, nearest neighbours, sequence packing and chat formatting.
"""
