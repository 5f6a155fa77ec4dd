"""Readers and writers for input files, data lake layers, the warehouse and databases."""
