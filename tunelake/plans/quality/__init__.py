"""Data quality audits that show where records are dropped, duplicated or misparsed upstream of the dashboard."""
