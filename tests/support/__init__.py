"""Shared test inputs, brute-force reference implementations and comparison helpers."""
