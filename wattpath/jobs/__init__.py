"""Batch jobs that maintain tables: network loading, belief maintenance and learning runs."""
