"""Jobs that cluster cells into populations, label cells and profile the populations."""
