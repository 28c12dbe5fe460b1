"""Readers and writers: input tables, folder trees, packed containers, saved models."""
