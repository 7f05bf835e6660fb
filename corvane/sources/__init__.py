"""Readers for raw text lines and writers of the text reports."""
