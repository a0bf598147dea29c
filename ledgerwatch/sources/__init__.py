"""Readers for the warehouse tables, uploaded files and exports."""
