"""Generic DataFrame operators used by the health plans."""
