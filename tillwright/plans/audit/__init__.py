"""Write and query the sales audit log."""
