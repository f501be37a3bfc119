"""Readers for the publisher's source data: download pages, zip archives and pipe-delimited text."""
