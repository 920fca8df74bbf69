"""Business reports over the silver tables."""
