"""Readers: bronze and reference tables, and fetched JSON documents."""
