"""Utilities for scaling the operators to large and skewed data.

A real meter has at most a few thousand days, but a default id shared by unconfigured devices can
account for a large fraction of a table. Sizes are therefore checked before a group is processed in a
single task or a table is broadcast. Oversized data is never dropped or sampled.
"""
