"""Load raw messages and CSV files into the staging and bronze tables."""
