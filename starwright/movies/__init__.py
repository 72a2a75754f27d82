"""Movie data warehouse: exports, tables, cube model and stored analyses."""
