"""Readers and writers for the delivered files and the layer tables."""
