"""Where rows come from and go to: landing folders, file archives and catalog tables."""
