"""Quality checks and audits of the feeds and lake for missing, rejected, late or conflicting data."""
