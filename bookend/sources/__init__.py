"""Readers for logs and tables, and atomic writers for job results."""
