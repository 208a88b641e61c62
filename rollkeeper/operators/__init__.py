"""DataFrame transformations that make up the status job. None of them modifies a table."""
