"""Jobs for the fitness extract, from source table ingestion to its output formats."""
