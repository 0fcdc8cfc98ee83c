"""Readers and writers for the warehouse's inputs and outputs."""
