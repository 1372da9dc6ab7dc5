"""Cluster runtime utilities: file system access, scratch space, size estimates and threading."""
