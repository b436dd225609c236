"""Reports on the loaded forum data: communities, authors, links, terms, threads and the reply graph."""
