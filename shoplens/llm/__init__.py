"""Preparation of training text: de-duplication, filtering, formatting, sharding, tokens."""
