"""I/O for stored tables, CSV exports, versioned outputs and shared scratch space."""
