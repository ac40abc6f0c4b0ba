"""Readers of the chain's exports and writers of analysis results."""
