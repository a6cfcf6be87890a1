"""Reusable DataFrame operations: metric attachment, paging, quantiles and rolling counts."""
