"""Reading raw envelope tables, landing saved response files, and published copy-on-write tables."""
