"""Readers for CDC sources: topics, landing folders and their archives."""
