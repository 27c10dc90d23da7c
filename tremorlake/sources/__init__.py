"""Readers and writers for the data lake's directories and tables, and clients for the two remote services."""
