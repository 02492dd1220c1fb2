"""Apply changes to a store, enforcing its constraints and auditing every change to a sale."""
