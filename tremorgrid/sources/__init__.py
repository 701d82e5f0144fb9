"""Readers and writers for the earthquake feed, boundary files, warehouse tables and databases."""
