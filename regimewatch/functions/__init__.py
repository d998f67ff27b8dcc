"""Schemas and column expressions shared by all operators."""
