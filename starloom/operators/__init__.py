"""Reusable relational operators. They take their keys and columns as arguments and know nothing
about order lines, so the warehouse model is a thin layer over them."""
