"""DataFrame workflows that chain operators, log warnings and write results."""
