"""Readers, validators and writers for the input tables and stage tables."""
