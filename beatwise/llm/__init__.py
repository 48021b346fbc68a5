"""Preparation of language-model training text: filtering, de-duplication, tokenising, packing."""
