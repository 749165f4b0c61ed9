"""Reusable DataFrame operators: history replacement, dense tables, ad flattening."""
