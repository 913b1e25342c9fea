"""Preparation of language-model training data: finding copies, cleaning, mixing and encoding documents."""
