"""Readers for the raw registry tables and writers for warehouse tables."""
