"""Relational and graph operators that stay parallel under heavy key skew."""
