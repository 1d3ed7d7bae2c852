"""Readers and writers for the shop inputs and job outputs."""
