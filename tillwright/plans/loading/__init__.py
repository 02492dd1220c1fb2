"""Load INSERT scripts, CSV and JSON Lines into the typed sales logs, and export to the same formats."""
