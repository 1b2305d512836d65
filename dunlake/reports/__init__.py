"""Reports on debts, customers, payments and contacts, computed from the Silver layer."""
