"""Readers for the landed inputs: ad-account exports, sheet windows, ad-library pages."""
