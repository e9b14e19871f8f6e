"""Readers for delivered trip files, stored weather responses and the landing log."""
