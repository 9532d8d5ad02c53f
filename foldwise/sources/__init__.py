"""Readers for input tables and text files, and atomic writers for results."""
