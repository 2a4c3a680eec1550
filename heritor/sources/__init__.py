"""Readers and writers for studies, manifests, LD panels and results."""
