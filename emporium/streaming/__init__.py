"""Continuous and incremental processing of order exports.

:mod:`orders` stages order files as they arrive and keeps running daily
counts with Structured Streaming; :mod:`incremental` merges batches of new
and changed orders into the stored order fact.
"""
