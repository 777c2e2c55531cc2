"""Readers for the warehouse's inputs: the order-line export, the raw drop files and their manifest."""
