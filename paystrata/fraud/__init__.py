"""Rule-based fraud and money laundering signals computed from the silver tables."""
