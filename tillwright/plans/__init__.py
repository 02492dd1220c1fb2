"""Jobs grouped by domain. In each package, `queries` runs them on a folder and `sql` holds the reference queries."""
