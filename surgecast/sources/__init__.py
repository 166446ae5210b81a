"""Inputs and outputs: landed-file tables, JSON parsing, the seat table, writers and polling."""
