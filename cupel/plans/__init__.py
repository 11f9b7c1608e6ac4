"""Jobs that read tables or files, apply operators and write the results."""
