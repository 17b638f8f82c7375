"""Readers and writers for raw meter reading files, profile exports and stored tables."""
