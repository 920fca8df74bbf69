"""Transformations for each lake layer. They perform no I/O, so streaming jobs use them too."""
