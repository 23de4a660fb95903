"""Reports on request backlog, lifecycle and ownership."""
