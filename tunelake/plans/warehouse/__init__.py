"""The star schema: five dimensions, the fact table of plays and the wide table."""
