"""Expressions shared by all operators: blanks, strict parsing and text rendering."""
