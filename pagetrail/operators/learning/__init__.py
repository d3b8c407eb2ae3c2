"""Word vectors and their applications: topic classification, clustering and article similarity."""
