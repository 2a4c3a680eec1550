"""DataFrame transformations. Each processes all studies at once, keyed by ``study_id``."""
