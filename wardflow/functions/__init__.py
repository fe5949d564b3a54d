"""Column expressions: wall-clock times, display labels and list filters."""
