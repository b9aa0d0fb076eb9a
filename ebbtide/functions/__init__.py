"""Column expressions shared by all jobs (cleaning, keys, bands, text)."""
