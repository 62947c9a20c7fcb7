"""Learned models over postings: salary bands, role categories and role families (Spark ML)."""
