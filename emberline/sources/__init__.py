"""Input readers and table persistence on shared storage."""
