"""Generic DataFrame operators for star schemas, graphs and change logs."""
